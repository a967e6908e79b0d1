-- Clusters of linked people, found by passing each id on to everyone with a greater one.
WITH RECURSIVE link AS MATERIALIZED ${network_links},
reach (us, person_id, origin) AS (
    SELECT us, person_id, person_id FROM link
    UNION
    SELECT us, neighbour, origin FROM reach JOIN link USING (us, person_id) WHERE origin < neighbour
),
member AS (SELECT us, person_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
SELECT
    us, person_id, cluster_id,
    count(*) OVER cluster AS cluster_size, count(*) FILTER (positive) OVER cluster AS cluster_positives
FROM member JOIN ${network_people} USING (us, person_id)
WINDOW cluster AS (PARTITION BY us, cluster_id)
