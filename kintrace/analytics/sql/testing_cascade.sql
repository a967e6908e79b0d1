-- The report's contacts at each step of tracing, at four levels.
SELECT
    CASE grouping(distrito, us, periodo_alocacao)
        WHEN 0 THEN 'period' WHEN 1 THEN 'facility' WHEN 3 THEN 'district' ELSE 'total'
    END AS level,
    distrito, us, periodo_alocacao,
    count(*) AS contacts,
    count(DISTINCT (us, patient_id)) AS index_patients,
    count(allocationDate) AS allocated,
    count(*) FILTER (testOferred = 'Sim') AS offered,
    count(*) FILTER (testAccepted = 'Sim') AS accepted,
    count(*) FILTER (hivTestResultIdAfter IN (703, 664)) AS tested,
    count(*) FILTER (hivTestResultIdAfter = 703) AS positive,
    positive / nullif(tested, 0) AS positivity
FROM ${index_case_report}
GROUP BY ROLLUP (distrito, us, periodo_alocacao)
HAVING count(*) > 0
