-- Everyone's test status, worked out afresh for each period close.
WITH closing AS (
    SELECT day::DATE AS close_date
    FROM generate_series(${start}, ${monitoring}, INTERVAL 1 DAY) AS calendar(day)
    WHERE day(day) = 20
),
last_day AS (
    SELECT *
    FROM obs JOIN closing ON obs_datetime::DATE <= close_date
    WHERE voided = 0 AND concept_id IN (23779, 23780)
    QUALIFY rank() OVER (PARTITION BY close_date, us, person_id ORDER BY obs_datetime::DATE DESC) = 1
),
status AS (
    SELECT
        us, close_date,
        first(value_coded ORDER BY obs_datetime DESC, obs_id DESC) FILTER (value_coded IN (703, 664, 1067)) AS code
    FROM last_day
    GROUP BY us, close_date, person_id
)
SELECT
    us, close_date,
    count(*) FILTER (code = 703) AS positive, count(*) FILTER (code = 664) AS negative,
    count(*) FILTER (code = 1067) AS unknown, count(*) FILTER (code IS NULL) AS unreadable
FROM status
GROUP BY ALL
