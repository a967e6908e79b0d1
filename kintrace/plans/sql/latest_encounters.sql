-- Each patient's latest forms of every type.
SELECT
    us, encounter_id, patient_id, encounter_type, location_id, encounter_datetime,
    count(*) OVER (PARTITION BY us, patient_id, encounter_type, encounter_datetime) AS tied,
    (${cutoff} - encounter_datetime::DATE)::INT AS days_since
FROM encounter
WHERE voided = 0 AND encounter_datetime::DATE <= ${cutoff}
QUALIFY rank() OVER (PARTITION BY us, patient_id, encounter_type ORDER BY encounter_datetime DESC) = 1
