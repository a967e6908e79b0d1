-- Allocated contacts per district and reason for not being found.
WITH given AS (
    SELECT distrito, hivTestResultIdAfter, allocated, unnest(string_split(notFoundReason, ',')) AS reason
    FROM (
        SELECT *, count(*) OVER (PARTITION BY distrito) AS allocated
        FROM ${index_case_report}
        WHERE allocationDate IS NOT NULL
    )
)
SELECT
    distrito, reason, count(*) AS contacts, count(*) FILTER (hivTestResultIdAfter IN (703, 664)) AS tested,
    allocated, count(*) / allocated AS share
FROM given
GROUP BY distrito, reason, allocated
