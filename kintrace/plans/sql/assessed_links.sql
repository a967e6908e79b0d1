-- Each link of an index patient, with the outcome of every eligibility test.
WITH detail AS ${person_details}
SELECT
    l.*, b.hivTestResultId, i.age AS personIndexAge, c.age AS personContactAge,
    i.person_id IS NOT NULL AND c.person_id IS NOT NULL AS registered,
    e.patient_id IS NOT NULL AS enrolled,
    CASE coalesce(b.hivTestResultId, 1067)
        WHEN 1067 THEN true WHEN 664 THEN l.relationship = 21 ELSE false
    END AS needs_test,
    CASE
        WHEN l.relationship = 21 THEN true
        WHEN i.age < 15 THEN c.age > 15
        WHEN i.age > 15 THEN coalesce(c.age < 15, true)
    END AS ages_fit
FROM ${index_contacts} l
LEFT JOIN detail i ON i.us = l.us AND i.person_id = l.patient_id
LEFT JOIN detail c ON c.us = l.us AND c.person_id = l.conviventePersonId
LEFT JOIN ${enrolments} e ON e.us = l.us AND e.patient_id = l.patient_id
LEFT JOIN ${baseline_tests} b ON b.us = l.us AND b.person_id = l.conviventePersonId
