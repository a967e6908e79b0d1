-- Every allocation of a person to a worker, with its day and reporting period.
SELECT
    us, obs_id, person_id, obs_datetime, value_text AS system_id, obs_datetime::DATE AS day,
    strftime(obs_datetime::DATE + CASE WHEN day(obs_datetime) > 20 THEN 30 ELSE 0 END, '%Y%m') AS period
FROM obs
WHERE voided = 0 AND concept_id = 1912 AND encounter_id IS NULL AND comments IS NULL
