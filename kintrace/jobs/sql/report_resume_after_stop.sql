-- The whole report, of which the first attempt wrote the first half of the facilities.
WITH progress AS (
    SELECT us, CASE WHEN 2 * row_number() OVER (ORDER BY us) <= count(*) OVER () THEN 1 ELSE 2 END AS attempt
    FROM facility
)
SELECT
    us, conviventePersonId, patient_id, allocationDate, hivTestResultAfter, periodo_alocacao, distrito, attempt
FROM ${index_case_report} JOIN progress USING (us)
