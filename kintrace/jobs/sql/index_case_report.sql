-- The published report, without its load time.
SELECT
    row_number() OVER (ORDER BY l.us, l.conviventePersonId) AS id,
    l.*,
    strftime(l.allocationDate + CASE WHEN day(l.allocationDate) > 20 THEN 30 ELSE 0 END, '%Y%m')
        AS periodo_alocacao,
    f.distrito
FROM ${contact_line_list} l JOIN ${facility_lookup} f ON f.us = l.us
WHERE f.location_id IS NOT NULL AND f.district_rows = 1
