-- The people linked to each index patient, in either direction, with that direction's label.
WITH link AS (
    SELECT r.*, t.a_is_to_b, t.b_is_to_a
    FROM relationship r
    JOIN (SELECT us, unnest(relationship_types, recursive := true) FROM facility) t
        ON t.us = r.us AND t.relationship_type_id = r.relationship
    WHERE r.relationship IN (3, 6, 12, 13, 14, 21)
),
directed (us, patient_id, conviventePersonId, relationship, relacionamentoComIndice) AS (
    SELECT us, person_b, person_a, relationship, a_is_to_b FROM link
    UNION
    SELECT us, person_a, person_b, relationship, b_is_to_a FROM link
)
SELECT * FROM directed SEMI JOIN ${index_cases} USING (us, patient_id)
