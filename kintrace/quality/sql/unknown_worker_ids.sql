-- Ids in the window's allocations that match no named account, and the account they nearly match.
WITH worker AS (SELECT us, system_id FROM user_account SEMI JOIN person_name USING (us, person_id))
SELECT
    us, system_id, count(*) AS allocations, count(DISTINCT person_id) AS patients, max(day) AS last_used,
    (SELECT min(w.system_id) FROM worker w
     WHERE w.us = a.us
        AND lower(strip_accents(trim(w.system_id, ' '))) = lower(strip_accents(trim(a.system_id, ' '))))
        AS probably_meant
FROM ${allocation_log} a ANTI JOIN worker USING (us, system_id)
WHERE day BETWEEN ${start} AND ${monitoring}
GROUP BY us, system_id
