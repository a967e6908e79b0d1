-- Enrolled index patients and their listed contacts, by originating service and test site.
SELECT
    c.indexOrigemCi, c.local_teste,
    count(DISTINCT (us, patient_id)) AS index_patients,
    count(DISTINCT (us, patient_id)) FILTER (r.named_contacts = 0) AS without_contacts,
    count(l.conviventePersonId) AS contacts,
    count(*) FILTER (l.hivTestResultIdAfter IN (703, 664)) AS tested,
    count(*) FILTER (l.hivTestResultIdAfter = 703) AS positive,
    positive / index_patients AS positives_per_index
FROM ${index_case_roster} r
JOIN ${index_cases} c USING (us, patient_id)
LEFT JOIN ${contact_line_list} l USING (us, patient_id)
GROUP BY c.indexOrigemCi, c.local_teste
