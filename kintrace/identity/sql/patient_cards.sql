-- Each record's standing card numbers, reduced to ASCII letters and digits, without fillers.
SELECT DISTINCT us, patient_id, upper(regexp_replace(identifier, '[^A-Za-z0-9]', '', 'g')) AS card
FROM patient_identifier
WHERE voided = 0 AND regexp_matches(identifier, '[1-9]')
