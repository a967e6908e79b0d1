-- Each distinct tracing answer, without the id of whichever copy came first.
SELECT DISTINCT us, person_id, concept_id, obs_datetime, value_coded
FROM obs
WHERE voided = 0 AND concept_id IN (23779, 23780, 165266, 165267, 2031)
