-- People with a negative test day before their first positive one.
WITH result AS ${result_days},
onset AS (SELECT us, person_id, min(day) AS first_positive FROM result WHERE positive GROUP BY ALL)
SELECT
    us, person_id, max(day) AS last_negative, first_positive,
    (first_positive - last_negative)::INT AS gap_days,
    last_negative + gap_days // 2 AS midpoint,
    count(*) AS negative_days
FROM result JOIN onset USING (us, person_id)
WHERE negative AND day < first_positive
GROUP BY us, person_id, first_positive
