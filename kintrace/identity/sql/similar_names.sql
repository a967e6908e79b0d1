-- Every pair within a facility whose names have a trigram similarity of 0.8 or more, with none missed.
WITH gram AS MATERIALIZED (
    SELECT us, person_id, len(grams) AS size, unnest(grams) AS gram
    FROM (
        SELECT *, list_distinct([full_key[i : i + 2] FOR i IN range(1, length(full_key) - 1)]) AS grams
        FROM ${name_keys}
        WHERE length(full_key) >= 6
    )
)
SELECT us, a.person_id AS person_a, b.person_id AS person_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM gram a JOIN gram b USING (us, gram)
WHERE a.person_id < b.person_id
GROUP BY us, a.person_id, b.person_id, a.size, b.size
HAVING similarity >= 0.8
