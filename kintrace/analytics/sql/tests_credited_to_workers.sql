-- Contacts' test days, credited to the index patient's last spell begun by that day.
WITH credit AS (
    SELECT DISTINCT t.us, h.system_id, t.person_id, t.day, t.positive
    FROM ${result_days} t
    JOIN ${index_contacts} c ON c.us = t.us AND c.conviventePersonId = t.person_id
    JOIN ${allocation_history} h ON h.us = c.us AND h.person_id = c.patient_id AND h.valid_from::DATE <= t.day
    WHERE t.day >= ${start}
    QUALIFY rank() OVER (PARTITION BY t.us, t.person_id, t.day, c.patient_id ORDER BY h.spell DESC) = 1
)
SELECT
    us, system_id, count(*) AS test_days, count(*) FILTER (positive) AS positive_days,
    count(DISTINCT person_id) AS contacts
FROM credit
GROUP BY ALL
