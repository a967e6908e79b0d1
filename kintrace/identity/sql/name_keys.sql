-- Each person's current name reduced to a-z, without and with the middle name.
SELECT
    us, person_id,
    regexp_replace(lower(strip_accents(concat(given_name, family_name))), '[^a-z]', '', 'g') AS short_key,
    regexp_replace(lower(strip_accents(concat(given_name, middle_name, family_name))), '[^a-z]', '', 'g') AS full_key
FROM person_name
WHERE voided = 0
QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY person_name_id DESC) = 1
