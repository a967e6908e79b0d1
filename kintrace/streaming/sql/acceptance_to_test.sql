-- Each acceptance day with the first result day in the fourteen days that follow it.
WITH acceptance AS (
    SELECT DISTINCT us, person_id, obs_datetime::DATE AS accepted_on
    FROM obs
    WHERE voided = 0 AND concept_id = 165267 AND value_coded = 1065
),
result AS (
    SELECT us, person_id, obs_datetime::DATE AS day, bool_or(value_coded = 703) AS positive
    FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded IN (703, 664)
    GROUP BY ALL
)
SELECT a.us, a.person_id, a.accepted_on, min(r.day) AS tested_on, arg_min(r.positive, r.day) AS positive
FROM acceptance a
LEFT JOIN result r
    ON r.us = a.us AND r.person_id = a.person_id AND r.day BETWEEN a.accepted_on AND a.accepted_on + 14
GROUP BY ALL
