-- The run without the first facility, or the year-end run if that one found nothing.
WITH later AS (SELECT * FROM ${index_case_report} WHERE us > (SELECT min(us) FROM facility)),
kept AS (
    SELECT * FROM later
    UNION ALL
    SELECT * FROM ${index_case_report@2024-12-31} WHERE NOT EXISTS (SELECT 1 FROM later)
)
SELECT
    row_number() OVER (ORDER BY us, conviventePersonId) AS id,
    us, conviventePersonId, patient_id, allocationDate, hivTestResultAfter, periodo_alocacao, distrito
FROM kept
