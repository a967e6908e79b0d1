-- Each facility's tests per day on which they were made.
SELECT
    us, obs_datetime::DATE AS day, count(*) AS tests,
    count(*) FILTER (value_coded = 703) AS positive,
    count(*) FILTER (value_coded = 664) AS negative,
    count(*) FILTER (date_created::DATE - obs_datetime::DATE > 7) AS entered_late
FROM obs
WHERE voided = 0 AND concept_id IN (23779, 23780)
GROUP BY us, day
