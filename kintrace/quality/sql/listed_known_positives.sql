-- Listed contacts with a positive test before the start.
SELECT l.us, l.conviventePersonId, l.patient_id, min(o.obs_datetime) AS first_positive, l.hivTestResult, l.hivTestDate
FROM ${contact_line_list} l JOIN obs o ON o.us = l.us AND o.person_id = l.conviventePersonId
WHERE o.voided = 0 AND o.concept_id IN (23779, 23780) AND o.value_coded = 703 AND o.obs_datetime < ${start}
GROUP BY ALL
