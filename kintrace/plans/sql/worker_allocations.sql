-- The known worker last named on each person's last day with a childless allocation.
WITH allocation AS (SELECT * FROM ${allocation_log} WHERE day BETWEEN ${start} AND ${monitoring}),
last_day AS (
    SELECT a.us, a.person_id, max(a.day) AS day
    FROM allocation a ANTI JOIN obs child ON child.us = a.us AND child.obs_group_id = a.obs_id
    GROUP BY ALL
)
SELECT
    a.us, a.person_id, a.day AS allocationDate, u.username AS allocatedToUserName,
    concat(n.given_name, ' ', n.middle_name, ' ', n.family_name) AS allocatedToPersonName,
    a.period AS periodo_alocacao
FROM allocation a
SEMI JOIN last_day USING (us, person_id, day)
JOIN user_account u ON u.us = a.us AND u.system_id = a.system_id
JOIN person_name n ON n.us = u.us AND n.person_id = u.person_id
QUALIFY row_number() OVER (
    PARTITION BY a.us, a.person_id
    ORDER BY a.obs_datetime DESC, a.obs_id DESC, n.voided = 0 DESC, n.person_name_id DESC, u.user_id DESC) = 1
