-- Each facility's outcome: the first rule that applies.
WITH outcome AS (
    SELECT
        us, coalesce(n, 0) AS rows_found,
        CASE
            WHEN location_id IS NULL THEN ['failed', 'no_default_location']
            WHEN n IS NULL THEN ['empty', NULL]
            WHEN district_rows = 0 THEN ['failed', 'no_district']
            WHEN district_rows > 1 THEN ['failed', 'ambiguous_district']
            ELSE ['loaded', NULL]
        END AS verdict
    FROM ${facility_lookup}
    LEFT JOIN (SELECT us, count(*) AS n FROM ${contact_line_list} GROUP BY us) USING (us)
)
SELECT
    us, verdict[1] AS status, verdict[2] AS reason, rows_found,
    CASE WHEN verdict[1] = 'loaded' THEN rows_found ELSE 0 END AS rows_published
FROM outcome
