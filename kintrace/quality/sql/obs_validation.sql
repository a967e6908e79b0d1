-- Each standing observation with each rule it breaks.
WITH checked AS (
    SELECT
        o.us, o.obs_id, o.concept_id,
        o.obs_datetime::DATE < p.birthdate AS before_birth,
        o.obs_datetime::DATE > o.date_created::DATE AS observed_after_entry,
        e.voided <> 0 AS voided_encounter,
        CASE
            WHEN concept_id IN (21155, 23877, 23779, 23780, 165266, 165267, 2031) THEN value_coded IS NULL
            WHEN concept_id IN (23879, 1190) THEN value_datetime IS NULL
            WHEN concept_id IN (1912, 23781, 1460) THEN coalesce(replace(value_text, ' ', ''), '') = ''
        END AS missing_value,
        CASE
            WHEN concept_id IN (23779, 23780) THEN value_coded NOT IN (703, 664, 1067)
            WHEN concept_id = 21155 THEN value_coded NOT IN (21154, 6403)
        END AS unlisted_answer,
        concept_id IN (23879, 1190) AND value_datetime::DATE > o.date_created::DATE AS future_value
    FROM obs o
    LEFT JOIN person p ON p.us = o.us AND p.person_id = o.person_id
    LEFT JOIN encounter e ON e.us = o.us AND e.encounter_id = o.encounter_id
    WHERE o.voided = 0
)
SELECT us, obs_id, rule, concept_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (us, obs_id, concept_id)) INTO NAME rule VALUE broken)
WHERE broken
