-- Each record with all the records it reaches through shared cards.
WITH RECURSIVE held AS MATERIALIZED (SELECT {'us': us, 'id': patient_id} AS record, card FROM ${patient_cards}),
reach (record, other) AS (
    SELECT record, record FROM held
    UNION
    SELECT r.record, b.record FROM reach r JOIN held a ON a.record = r.other JOIN held b ON b.card = a.card
)
SELECT
    record.us AS us, record.id AS patient_id, (min(other)).us AS master_us, (min(other)).id AS master_patient_id,
    count(*) AS records, count(DISTINCT other.us) AS facilities
FROM reach
GROUP BY record
