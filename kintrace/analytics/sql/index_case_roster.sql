-- Enrolled index patients with their named, eligible and listed contacts.
SELECT
    c.us, c.patient_id, e.enrolled_on, c.data_aceita,
    (SELECT count(DISTINCT conviventePersonId) FROM ${index_contacts} x
     WHERE x.us = c.us AND x.patient_id = c.patient_id) AS named_contacts,
    (SELECT count(DISTINCT conviventePersonId) FROM ${eligible_pairs} x
     WHERE x.us = c.us AND x.patient_id = c.patient_id) AS eligible_contacts,
    (SELECT count(*) FROM ${contact_line_list} x
     WHERE x.us = c.us AND x.patient_id = c.patient_id) AS listed_contacts
FROM ${index_cases} c JOIN ${enrolments} e USING (us, patient_id)
