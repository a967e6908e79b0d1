-- Line-list counts from the records as they stood on the monitoring date, and as they stand now.
WITH entered_obs AS (
    SELECT * REPLACE (0 AS voided) FROM obs
    WHERE date_created::DATE <= ${monitoring} AND (obs.voided = 0 OR date_voided::DATE > ${monitoring})
),
entered_forms AS (SELECT * FROM encounter WHERE date_created::DATE <= ${monitoring}),
listed AS (
    SELECT 'now' AS known, us, hivTestResultIdAfter AS result FROM ${contact_line_list}
    UNION ALL
    (WITH obs AS (SELECT * FROM entered_obs), encounter AS (SELECT * FROM entered_forms)
     SELECT 'then', us, hivTestResultIdAfter FROM ${contact_line_list})
)
SELECT
    us,
    count(*) FILTER (known = 'then') AS contacts_then,
    count(*) FILTER (known = 'then' AND result IN (703, 664)) AS tested_then,
    count(*) FILTER (known = 'then' AND result = 703) AS positive_then,
    count(*) FILTER (known = 'now') AS contacts_now,
    count(*) FILTER (known = 'now' AND result IN (703, 664)) AS tested_now,
    count(*) FILTER (known = 'now' AND result = 703) AS positive_now
FROM facility LEFT JOIN listed USING (us)
GROUP BY us
