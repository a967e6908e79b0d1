-- Every index form with its answers as columns.
SELECT
    e.us, e.encounter_id, e.patient_id, e.encounter_datetime,
    first(o.value_coded ORDER BY o.obs_id DESC) FILTER (o.concept_id = 21155) AS site_code,
    first(o.value_coded ORDER BY o.obs_id DESC) FILTER (o.concept_id = 23877) AS origin_code,
    max(o.value_datetime) FILTER (o.concept_id = 23879) AS test_date,
    count(o.obs_id) AS answers
FROM ${index_forms} e
LEFT JOIN obs o ON o.us = e.us AND o.encounter_id = e.encounter_id AND o.voided = 0
GROUP BY ALL
