-- Enrolled patients who are not index patients, with the first reason that applies.
SELECT
    e.us, e.patient_id, e.enrolled_on,
    CASE
        WHEN p.patient_voided IS NULL THEN 'not_a_patient'
        WHEN p.patient_voided <> 0 THEN 'patient_voided'
        WHEN count(f.encounter_id) = 0 THEN 'no_index_form'
        WHEN count(own.us) = 0 THEN 'form_at_other_location'
        ELSE 'latest_form_lacks_site'
    END AS reason
FROM ${enrolments} e
ANTI JOIN ${index_cases} USING (us, patient_id)
LEFT JOIN person p ON p.us = e.us AND p.person_id = e.patient_id
LEFT JOIN ${index_forms} f ON f.us = e.us AND f.patient_id = e.patient_id
    AND f.encounter_datetime::DATE <= ${cutoff}
LEFT JOIN ${facility_lookup} own ON own.us = f.us AND own.location_id = f.location_id
GROUP BY e.us, e.patient_id, e.enrolled_on, p.patient_voided
