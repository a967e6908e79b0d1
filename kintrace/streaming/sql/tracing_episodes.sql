-- Each person's tracing visits, parted wherever more than 720 hours pass.
WITH visit AS (
    SELECT *, obs_datetime > lag(obs_datetime) OVER in_time + INTERVAL 720 HOUR AS after_gap
    FROM obs
    WHERE voided = 0 AND concept_id IN (2031, 165266, 165267, 23779, 23780)
    WINDOW in_time AS (PARTITION BY us, person_id ORDER BY obs_datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY us, person_id ORDER BY obs_datetime) AS episode FROM visit
)
SELECT
    us, person_id, min(obs_datetime) AS started, max(obs_datetime) AS ended, count(*) AS observations,
    count(*) FILTER (concept_id = 2031) AS not_found,
    count(*) FILTER (concept_id IN (23779, 23780) AND value_coded IN (703, 664)) > 0 AS tested
FROM numbered
GROUP BY us, person_id, episode
