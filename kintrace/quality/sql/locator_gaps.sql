-- Enrolled index patients with the locator details that they lack.
SELECT
    e.*,
    concat_ws(
        ',',
        CASE WHEN NOT regexp_matches(d.address, '[^; ]') THEN 'address' END,
        CASE WHEN regexp_matches(d.identifier, '[1-9]') IS NOT TRUE THEN 'card' END,
        CASE WHEN d.phone IS NULL THEN 'phone' END
    ) AS missing
FROM ${enrolments} e
SEMI JOIN ${index_cases} USING (us, patient_id)
JOIN ${person_details} d ON d.us = e.us AND d.person_id = e.patient_id
WHERE missing <> ''
