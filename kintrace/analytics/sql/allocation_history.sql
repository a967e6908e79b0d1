-- Spells of consecutive allocations to the same worker.
WITH instant AS (
    SELECT * FROM ${allocation_log} WHERE system_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY us, person_id, obs_datetime ORDER BY obs_id DESC) = 1
),
handover AS (
    SELECT * FROM instant
    QUALIFY system_id IS DISTINCT FROM lag(system_id) OVER (PARTITION BY us, person_id ORDER BY obs_datetime)
)
SELECT
    us, person_id, row_number() OVER in_time AS spell, system_id,
    obs_datetime AS valid_from, lead(obs_datetime) OVER in_time AS valid_to
FROM handover
WINDOW in_time AS (PARTITION BY us, person_id ORDER BY obs_datetime)
