-- How each contact differs between October's line list and the current one, compared cell by cell.
WITH earlier AS ${contact_line_list@2024-10-20},
later AS ${contact_line_list},
cell AS (
    UNPIVOT (
        SELECT us AS site, conviventePersonId AS contact, COLUMNS(*)::VARCHAR
        FROM (SELECT * FROM earlier UNION ALL SELECT * FROM later)
    ) ON COLUMNS(* EXCLUDE (site, contact)) INTO NAME field VALUE content
),
differing AS (
    SELECT site AS us, contact AS conviventePersonId, string_agg(DISTINCT field, ',' ORDER BY field) AS fields
    FROM (SELECT site, contact, field FROM cell GROUP BY site, contact, field, content HAVING count(*) = 1)
    GROUP BY ALL
)
SELECT
    us, conviventePersonId,
    CASE
        WHEN earlier.patient_id IS NULL THEN 'insert'
        WHEN later.patient_id IS NULL THEN 'delete'
        WHEN fields IS NULL THEN 'unchanged'
        ELSE 'update'
    END AS change,
    CASE WHEN change = 'update' THEN fields END AS changed_columns,
    earlier.patient_id AS old_patient_id,
    later.patient_id AS new_patient_id
FROM earlier
FULL JOIN later USING (us, conviventePersonId)
LEFT JOIN differing USING (us, conviventePersonId)
