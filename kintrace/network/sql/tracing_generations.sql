-- Each index patient's chain of sources, from a full list of their ancestors.
WITH RECURSIVE patient AS MATERIALIZED ${index_cases},
source AS MATERIALIZED (
    SELECT later.us, later.patient_id, earlier.patient_id AS source_id
    FROM ${index_contacts} c
    JOIN patient earlier ON earlier.us = c.us AND earlier.patient_id = c.patient_id
    JOIN patient later ON later.us = c.us AND later.patient_id = c.conviventePersonId
    WHERE earlier.data_aceita < later.data_aceita
    QUALIFY row_number() OVER (
        PARTITION BY later.us, later.patient_id ORDER BY earlier.data_aceita, earlier.patient_id) = 1
),
chain (us, patient_id, ancestor, steps) AS (
    SELECT us, patient_id, patient_id, 0 FROM patient
    UNION ALL
    SELECT c.us, c.patient_id, s.source_id, c.steps + 1
    FROM chain c JOIN source s ON s.us = c.us AND s.patient_id = c.ancestor
),
top AS (SELECT us, patient_id, arg_max(ancestor, steps) AS root_id, max(steps) AS generation FROM chain GROUP BY ALL),
below AS (SELECT us, ancestor AS patient_id, count(*) - 1 AS descendants FROM chain GROUP BY us, ancestor)
SELECT us, patient_id, source_id, root_id, generation, descendants
FROM top JOIN below USING (us, patient_id) LEFT JOIN source USING (us, patient_id)
