-- Traced links between different people, once from either end.
WITH traced AS (SELECT * FROM relationship WHERE relationship IN (3, 6, 12, 13, 14, 21) AND person_a <> person_b)
SELECT us, person_a AS person_id, person_b AS neighbour FROM traced
UNION
SELECT us, person_b, person_a FROM traced
