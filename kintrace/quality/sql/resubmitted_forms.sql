-- Encounters equal in heading and in their whole set of answers to one with a lower id.
WITH content AS (
    SELECT
        us, encounter_id,
        list_sort(list(DISTINCT to_json((concept_id, value_coded, value_datetime, value_text))::VARCHAR)) AS answers
    FROM obs
    WHERE voided = 0
    GROUP BY us, encounter_id
)
SELECT us, encounter_id, patient_id, min(encounter_id) OVER form AS original_id, count(*) OVER form AS copies
FROM encounter JOIN content USING (us, encounter_id)
WHERE voided = 0
WINDOW form AS (PARTITION BY us, patient_id, encounter_type, encounter_datetime, answers)
QUALIFY encounter_id <> original_id
