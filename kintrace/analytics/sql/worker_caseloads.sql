-- Each worker's allocated contacts and their outcomes, ranked by contacts tested.
SELECT
    us, allocatedToUserName,
    count(DISTINCT patient_id) AS index_patients,
    count(*) AS contacts,
    count(*) FILTER (testOferred = 'Sim') AS offered,
    count(*) FILTER (hivTestResultIdAfter IN (703, 664)) AS tested,
    count(*) FILTER (hivTestResultIdAfter = 703) AS positive,
    count(notFoundReason) AS not_found,
    tested / contacts AS tested_share,
    rank() OVER (PARTITION BY us ORDER BY tested DESC) AS facility_rank
FROM ${contact_line_list}
WHERE allocationDate IS NOT NULL
GROUP BY us, allocatedToUserName
