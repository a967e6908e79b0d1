-- Runs of five or more days without an entry, and the observations from them entered afterwards.
WITH entry_day AS (SELECT DISTINCT us, date_created::DATE AS day FROM obs),
gap AS (
    SELECT us, day + 1 AS gap_start, lead(day) OVER (PARTITION BY us ORDER BY day) - 1 AS gap_end FROM entry_day
)
SELECT
    g.*, (gap_end - gap_start + 1)::INT AS silent_days,
    (SELECT count(*) FROM obs o
     WHERE o.us = g.us AND o.obs_datetime::DATE BETWEEN gap_start AND gap_end AND o.date_created::DATE > gap_end)
        AS backlog
FROM gap g
WHERE gap_end - gap_start + 1 >= 5
