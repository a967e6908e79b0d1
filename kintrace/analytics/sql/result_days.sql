-- The days on which each person has a positive or negative test, through the monitoring date.
SELECT
    us, person_id, obs_datetime::DATE AS day,
    bool_or(value_coded = 703) AS positive, bool_or(value_coded = 664) AS negative
FROM obs
WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded IN (703, 664)
    AND obs_datetime::DATE <= ${monitoring}
GROUP BY ALL
