-- Only the first and the overtaking run ever show. If the latter has no rows, the former's report stays.
WITH audit AS MATERIALIZED (
    SELECT DATE '2024-12-31' AS run_date, [1, 2] AS stages, * FROM ${facility_run_audit@2024-12-31}
    UNION ALL
    SELECT DATE '2025-03-31', [3, 4], * FROM ${facility_run_audit@2025-03-31}
),
run AS (
    SELECT run_date, max(CASE WHEN sum(rows_published) > 0 THEN run_date END) OVER (ORDER BY run_date) AS shown
    FROM audit GROUP BY run_date
)
SELECT
    unnest(a.stages) AS stage, a.us, a.run_date AS audit_date, a.run_date AS log_date, a.status, a.rows_published,
    coalesce(v.rows_published, 0) AS rows_visible, v.run_date AS report_date
FROM audit a JOIN run USING (run_date)
LEFT JOIN audit v ON v.run_date = shown AND v.us = a.us AND v.rows_published > 0
