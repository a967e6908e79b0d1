-- New rows for the first facility, none for the second, and year-end rows for the rest.
WITH place AS (SELECT us, row_number() OVER (ORDER BY us) AS n FROM facility),
kept AS (
    SELECT *, ${monitoring} AS run_date FROM ${index_case_report} JOIN place USING (us) WHERE n = 1
    UNION ALL
    SELECT *, DATE '2024-12-31' FROM ${index_case_report@2024-12-31} JOIN place USING (us) WHERE n > 2
)
SELECT
    us, conviventePersonId, patient_id, allocationDate, hivTestResultAfter, periodo_alocacao, distrito, run_date
FROM kept
