-- The reasons given for each contact from the index patient's allocation onward.
WITH reason AS (
    SELECT DISTINCT us, person_id, obs_datetime::DATE AS day, ${NOT_FOUND_LABELS}[value_coded] AS label
    FROM obs
    WHERE voided = 0 AND value_coded IN (1366, 2024, 2026, 2011, 2032) AND obs_datetime::DATE <= ${monitoring}
)
SELECT
    c.us, c.patient_id, c.conviventePersonId,
    string_agg(DISTINCT r.label, ',' ORDER BY r.label) AS notFoundReason
FROM ${index_contacts} c
LEFT JOIN ${worker_allocations} a ON a.us = c.us AND a.person_id = c.patient_id
LEFT JOIN reason r ON r.us = c.us AND r.person_id = c.conviventePersonId AND r.day >= a.allocationDate
GROUP BY ALL
