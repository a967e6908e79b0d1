-- Each person's latest failed visit in the window.
SELECT
    us, person_id, obs_datetime, value_coded,
    ${NOT_FOUND_LABELS}[value_coded] AS reason,
    count(DISTINCT obs_datetime::DATE) OVER (PARTITION BY us, person_id) AS attempt_days
FROM obs
WHERE voided = 0 AND concept_id = 2031 AND obs_datetime::DATE BETWEEN ${start} AND ${monitoring}
QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
