-- Days on which a person has two or more different answers to one question.
SELECT
    us, person_id,
    CASE concept_id WHEN 165266 THEN 'offer' WHEN 165267 THEN 'acceptance' ELSE 'test' END AS question,
    obs_datetime::DATE AS day,
    count(*) AS observations,
    array_to_string(list_sort(list(DISTINCT value_coded)), ',') AS answers,
    first(value_coded ORDER BY obs_datetime DESC, obs_id DESC) AS last_answer
FROM obs
WHERE voided = 0 AND concept_id IN (23779, 23780, 165266, 165267) AND value_coded IS NOT NULL
GROUP BY us, person_id, question, day
HAVING count(DISTINCT value_coded) >= 2
