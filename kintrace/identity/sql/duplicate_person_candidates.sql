-- People born on one day whose names are at most one edit apart, by comparing them all.
WITH named AS MATERIALIZED (
    SELECT * FROM person JOIN ${name_keys} USING (us, person_id) WHERE length(short_key) >= 6
)
SELECT
    a.us AS us_a, a.person_id AS person_a, b.us AS us_b, b.person_id AS person_b, a.birthdate,
    levenshtein(a.short_key, b.short_key)::INT AS edit_distance
FROM named a JOIN named b ON a.birthdate = b.birthdate AND (a.us, a.person_id) < (b.us, b.person_id)
WHERE edit_distance <= 1
