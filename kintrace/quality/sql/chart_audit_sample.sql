-- The twentieth of each stratum, rounded up, with the smallest tickets.
SELECT
    us, conviventePersonId, patient_id, hivTestResultAfter,
    count(*) OVER (PARTITION BY us, hivTestResultAfter) AS stratum_size,
    (stratum_size + 19) // 20 AS sample_size,
    stratum_size / sample_size AS weight
FROM ${contact_line_list}
QUALIFY row_number() OVER (
    PARTITION BY us, hivTestResultAfter ORDER BY sha256('audit|' || us || '|' || conviventePersonId)) <= sample_size
