-- The line list over the current version of every observation.
WITH corrected AS (
    SELECT * EXCLUDE (change_id, changed_at, deleted)
    FROM (SELECT *, 0 AS deleted FROM obs UNION ALL BY NAME SELECT * FROM obs_change)
    QUALIFY row_number() OVER (PARTITION BY us, obs_id ORDER BY change_id DESC NULLS LAST) = 1 AND deleted = 0
)
SELECT * FROM (WITH obs AS (SELECT * FROM corrected) SELECT * FROM ${contact_line_list})
