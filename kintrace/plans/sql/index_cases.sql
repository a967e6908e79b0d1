-- Patients whose latest index form at the facility's own location names a test site.
WITH latest AS (
    SELECT e.us, e.patient_id, e.encounter_id, e.encounter_datetime
    FROM ${index_forms} e
    JOIN ${facility_lookup} f ON f.us = e.us AND f.location_id = e.location_id
    JOIN person p ON p.us = e.us AND p.person_id = e.patient_id AND p.patient_voided = 0
    WHERE e.encounter_datetime::DATE <= ${cutoff}
    QUALIFY rank() OVER (PARTITION BY e.us, e.patient_id ORDER BY e.encounter_datetime DESC) = 1
),
answer AS (
    SELECT l.*, o.obs_id, o.concept_id, o.value_coded, o.value_datetime
    FROM latest l JOIN obs o USING (us, encounter_id)
    WHERE o.voided = 0
),
site AS (SELECT * FROM answer WHERE concept_id = 21155 AND value_coded IN (21154, 6403)),
chosen AS (
    SELECT * FROM site
    QUALIFY row_number() OVER (PARTITION BY us, patient_id ORDER BY encounter_id DESC, obs_id DESC) = 1
),
origin AS (
    SELECT us, encounter_id, value_coded FROM answer WHERE concept_id = 23877
    QUALIFY row_number() OVER (PARTITION BY us, encounter_id ORDER BY obs_id DESC) = 1
),
tested AS (
    SELECT us, patient_id, max(value_datetime) AS data_testagem
    FROM answer SEMI JOIN site USING (us, encounter_id)
    WHERE concept_id = 23879
    GROUP BY ALL
)
SELECT
    c.us, c.patient_id, c.encounter_datetime AS data_aceita, t.data_testagem,
    ${SITE_LABELS}[c.value_coded] AS local_teste,
    ${SERVICE_LABELS}[o.value_coded] AS indexOrigemCi
FROM chosen c
LEFT JOIN origin o ON o.us = c.us AND o.encounter_id = c.encounter_id
LEFT JOIN tested t ON t.us = c.us AND t.patient_id = c.patient_id
