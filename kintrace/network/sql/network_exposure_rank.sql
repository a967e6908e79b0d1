-- Scores after 15 steps of spreading from known positives.
WITH RECURSIVE link AS MATERIALIZED ${network_links},
people AS MATERIALIZED ${network_people},
spread (us, person_id, positive, degree, score, step) AS (
    SELECT *, positive::DOUBLE, 0 FROM people
    UNION ALL
    SELECT
        p.us, p.person_id, p.positive, p.degree, 0.15 * p.positive::DOUBLE + 0.85 * sum(s.score / s.degree), s.step + 1
    FROM spread s
    JOIN link l ON l.us = s.us AND l.person_id = s.person_id
    JOIN people p ON p.us = l.us AND p.person_id = l.neighbour
    WHERE s.step < 15
    GROUP BY p.us, p.person_id, p.positive, p.degree, s.step
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 15
