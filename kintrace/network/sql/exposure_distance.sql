-- Each linked person's fewest links to a known positive, by breadth-first search.
WITH RECURSIVE link AS MATERIALIZED ${network_links},
people AS MATERIALIZED ${network_people},
reach (us, person_id, hops, nearest_positive) USING KEY (us, person_id) AS (
    SELECT us, person_id, 0, person_id FROM people WHERE positive
    UNION ALL
    SELECT l.us, l.neighbour, min(r.hops) + 1, min(r.nearest_positive)
    FROM reach r
    JOIN link l ON l.us = r.us AND l.person_id = r.person_id
    ANTI JOIN recurring.reach seen ON seen.us = l.us AND seen.person_id = l.neighbour
    GROUP BY l.us, l.neighbour
)
SELECT us, person_id, hops, nearest_positive FROM people LEFT JOIN reach USING (us, person_id)
