-- Enrolled patients with each linked person who tested positive in the window.
WITH link (us, patient_id, contact_id, relationship) AS (
    SELECT us, person_a, person_b, relationship FROM relationship
    UNION
    SELECT us, person_b, person_a, relationship FROM relationship
)
SELECT l.us, l.patient_id, l.contact_id, min(o.obs_datetime) AS first_positive, bool_or(l.relationship = 21) AS partner
FROM link l
SEMI JOIN ${enrolments} USING (us, patient_id)
JOIN obs o ON o.us = l.us AND o.person_id = l.contact_id
WHERE l.relationship IN (3, 6, 12, 13, 14, 21) AND l.patient_id <> l.contact_id
    AND o.voided = 0 AND o.concept_id IN (23779, 23780) AND o.value_coded = 703
    AND o.obs_datetime::DATE BETWEEN ${start} AND ${monitoring}
GROUP BY ALL
