-- The readable result on each person's last test day so far, unless that day is their baseline.
WITH last_day AS (
    SELECT * FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND obs_datetime::DATE <= ${monitoring}
    QUALIFY rank() OVER (PARTITION BY us, person_id ORDER BY obs_datetime::DATE DESC) = 1
)
SELECT
    us, person_id, value_coded AS hivTestResultIdAfter,
    ${RESULT_LABELS}[value_coded] AS hivTestResultAfter,
    obs_datetime::DATE AS hivTestDateAfter
FROM last_day LEFT JOIN ${baseline_tests} b USING (us, person_id)
WHERE value_coded IN (703, 664, 1067) AND (b.hivTestDate IS NULL OR obs_datetime::DATE > b.hivTestDate)
QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
