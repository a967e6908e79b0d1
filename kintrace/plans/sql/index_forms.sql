-- Standing encounters whose type is their facility's index-testing form.
SELECT e.*
FROM encounter e
SEMI JOIN (SELECT us, unnest(encounter_types, recursive := true) FROM facility) t
    ON t.us = e.us AND t.encounter_type_id = e.encounter_type
    AND t.uuid = '4f215536-f90d-4e0c-81e1-074047eecd68'
WHERE e.voided = 0
