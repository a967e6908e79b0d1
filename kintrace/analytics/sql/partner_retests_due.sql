-- Eligible partners with only negative results, the last at least 90 days old.
SELECT
    p.us, p.conviventePersonId, count(DISTINCT p.patient_id) AS index_patients,
    max(r.day) AS last_negative, last_negative + 90 AS due_on, (${monitoring} - due_on)::INT AS days_overdue
FROM ${eligible_pairs} p JOIN ${result_days} r ON r.us = p.us AND r.person_id = p.conviventePersonId
WHERE p.relationship = 21 AND p.patient_id <> p.conviventePersonId
GROUP BY p.us, p.conviventePersonId
HAVING NOT bool_or(r.positive) AND days_overdue >= 0
