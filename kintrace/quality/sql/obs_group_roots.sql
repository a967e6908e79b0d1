-- Each grouped observation's chain of parents, walked one step at a time until it ends or repeats.
WITH RECURSIVE walk (us, obs_id, reached, next_id, seen, under_voided) AS (
    SELECT us, obs_id, obs_id, obs_group_id, [obs_id], false FROM obs WHERE obs_group_id IS NOT NULL
    UNION ALL
    SELECT w.us, w.obs_id, p.obs_id, p.obs_group_id, list_append(w.seen, p.obs_id), w.under_voided OR p.voided <> 0
    FROM walk w JOIN obs p ON p.us = w.us AND p.obs_id = w.next_id
    WHERE NOT list_contains(w.seen, w.next_id)
)
SELECT
    us, obs_id,
    CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(seen, next_id) THEN 'cyclic' ELSE 'orphaned' END
        AS status,
    CASE WHEN next_id IS NULL THEN reached END AS root_id,
    CASE WHEN next_id IS NULL THEN (len(seen) - 1)::INT END AS depth,
    CASE WHEN next_id IS NULL THEN under_voided END AS under_voided
FROM walk
QUALIFY row_number() OVER (PARTITION BY us, obs_id ORDER BY len(seen) DESC) = 1
