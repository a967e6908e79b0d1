-- Patients added to the tracing cohort from the start through the cutoff.
SELECT us, patient_id, min(date_created::DATE) AS enrolled_on
FROM cohort_member
WHERE cohort_id = 8 AND date_created::DATE BETWEEN ${start} AND ${cutoff}
GROUP BY ALL
