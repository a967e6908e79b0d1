-- Patients allocated per facility and period, with change, running total and moving average.
WITH grid AS (
    SELECT us, strftime(unnest(generate_series(date_trunc('month', ${start}), ${monitoring}, INTERVAL 1 MONTH)), '%Y%m')
        AS period
    FROM facility
),
counted AS (
    SELECT us, period, count(DISTINCT person_id) AS patients
    FROM grid LEFT JOIN ${allocation_log} USING (us, period)
    GROUP BY ALL
)
SELECT
    *, patients - lag(patients) OVER in_time AS change,
    (sum(patients) OVER in_time)::BIGINT AS running_total,
    avg(patients) OVER (PARTITION BY us ORDER BY period ROWS 2 PRECEDING) AS moving_average
FROM counted
WINDOW in_time AS (PARTITION BY us ORDER BY period)
