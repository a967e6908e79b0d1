-- Observations and people numbered by facility and id.
WITH o AS (SELECT *, row_number() OVER (ORDER BY us, obs_id) AS obs_key FROM obs),
p AS (SELECT *, row_number() OVER (ORDER BY us, person_id) AS person_key FROM person)
SELECT o.us, o.obs_id, o.obs_key, p.person_key, parent.obs_key AS parent_key
FROM o
LEFT JOIN p ON p.us = o.us AND p.person_id = o.person_id
LEFT JOIN o parent ON parent.us = o.us AND parent.obs_id = o.obs_group_id
