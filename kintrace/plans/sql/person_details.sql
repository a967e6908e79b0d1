-- Everyone's age and current name, card number, address and phone.
WITH name AS (
    SELECT * FROM person_name WHERE voided = 0
    QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY person_name_id DESC) = 1
),
card AS (
    SELECT us, patient_id AS person_id, identifier FROM patient_identifier WHERE voided = 0
    QUALIFY row_number() OVER (PARTITION BY us, patient_id ORDER BY patient_identifier_id DESC) = 1
),
home AS (
    SELECT * FROM person_address WHERE voided = 0
    QUALIFY row_number() OVER (PARTITION BY us, person_id ORDER BY person_address_id DESC) = 1
),
telephone AS (
    SELECT us, person_id, max(value) AS phone
    FROM person_attribute
    WHERE voided = 0 AND person_attribute_type_id = 9 AND replace(value, ' ', '') <> ''
    GROUP BY ALL
)
SELECT
    us, person_id, gender,
    date_part('year', age(${as_of}::TIMESTAMP, birthdate::TIMESTAMP)) AS age,
    concat(given_name, ' ', middle_name, ' ', family_name) AS full_name,
    identifier,
    concat_ws('; ', address6, address5, address1) AS address,
    phone
FROM person
LEFT JOIN name USING (us, person_id)
LEFT JOIN card USING (us, person_id)
LEFT JOIN home USING (us, person_id)
LEFT JOIN telephone USING (us, person_id)
