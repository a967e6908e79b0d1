-- Pairs that fail only the age rule, where an age is unknown or exactly 15.
SELECT DISTINCT
    us, patient_id, conviventePersonId, personIndexAge, personContactAge,
    CASE
        WHEN personIndexAge IS NULL THEN 'index_age_unknown'
        WHEN personIndexAge = 15 THEN 'index_at_age_limit'
        WHEN personContactAge IS NULL THEN 'contact_age_unknown'
        WHEN personContactAge = 15 THEN 'contact_at_age_limit'
    END AS reason
FROM ${assessed_links}
WHERE registered AND enrolled AND needs_test AND ages_fit IS NOT TRUE AND reason IS NOT NULL
