-- The five neighbourhoods per district with most positive contacts.
WITH home AS (
    SELECT
        us, person_id AS patient_id,
        regexp_replace(lower(strip_accents(address6)), '[^a-z0-9]', '', 'g') AS neighbourhood
    FROM person_address
    WHERE voided = 0
    QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY person_address_id DESC) = 1
),
counted AS (
    SELECT distrito, neighbourhood, count(*) AS tested, count(*) FILTER (hivTestResultIdAfter = 703) AS positive
    FROM ${index_case_report} JOIN home USING (us, patient_id)
    WHERE hivTestResultIdAfter IN (703, 664) AND neighbourhood <> ''
    GROUP BY ALL
)
SELECT
    distrito, neighbourhood,
    (row_number() OVER (PARTITION BY distrito ORDER BY positive DESC, tested, neighbourhood))::INT AS place,
    tested, positive, positive / tested AS positivity
FROM counted
WHERE positive > 0
QUALIFY place <= 5
