-- The readable result on each person's last test day before the start.
WITH last_day AS (
    SELECT * FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND obs_datetime::DATE < ${start}
    QUALIFY rank() OVER (PARTITION BY us, person_id ORDER BY obs_datetime::DATE DESC) = 1
)
SELECT
    us, person_id, value_coded AS hivTestResultId,
    ${RESULT_LABELS}[value_coded] AS hivTestResult,
    obs_datetime::DATE AS hivTestDate
FROM last_day
WHERE value_coded IN (703, 664, 1067)
QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
