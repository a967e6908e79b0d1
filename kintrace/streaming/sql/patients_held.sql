-- Per worker, the people whose latest allocation names them.
WITH holder AS (
    SELECT * FROM ${allocation_log} WHERE system_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
)
SELECT us, system_id, count(*) AS patients, max(obs_datetime) AS newest_allocation FROM holder GROUP BY ALL
