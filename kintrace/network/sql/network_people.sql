-- Each linked person, whether they are a known positive, and their number of links.
SELECT
    us, person_id,
    EXISTS (SELECT 1 FROM ${result_days} r WHERE r.us = l.us AND r.person_id = l.person_id AND r.positive)
        AS positive,
    count(*) AS degree
FROM ${network_links} l
GROUP BY us, person_id
