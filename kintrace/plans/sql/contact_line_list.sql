-- One eligible pair per contact, with both people's details and the follow-up so far.
WITH pair AS (
    SELECT * FROM ${eligible_pairs} JOIN ${index_cases} USING (us, patient_id)
    QUALIFY row_number() OVER (
        PARTITION BY us, conviventePersonId
        ORDER BY data_aceita DESC, patient_id, relationship, relacionamentoComIndice NULLS LAST) = 1
),
detail AS ${person_details},
followup AS ${followup_snapshot}
SELECT
    p.patient_id, p.data_aceita, p.data_testagem, p.local_teste, p.indexOrigemCi,
    p.conviventePersonId, p.relationship, p.relacionamentoComIndice,
    b.hivTestResultId, b.hivTestResult, b.hivTestDate,
    a.allocationDate, a.allocatedToUserName, a.allocatedToPersonName,
    fc.testOferred, fc.obsTesteOferedDate, fc.testAccepted, fc.obsTesteAcceptedDate, fc.nidContact,
    t.hivTestResultIdAfter, coalesce(t.hivTestResultAfter, '') AS hivTestResultAfter, t.hivTestDateAfter,
    fi.artStartDate, n.notFoundReason, fc.referredHFName,
    p.personContactAge, c.full_name AS personContactName, i.full_name AS personIndexName,
    c.person_id AS personContactId, c.gender AS personContactGender, i.gender AS personIndexGender,
    p.personIndexAge, i.identifier AS nidIndex, i.address AS indexAddress, i.phone AS telefone, p.us
FROM pair p
JOIN detail i ON i.us = p.us AND i.person_id = p.patient_id
JOIN detail c ON c.us = p.us AND c.person_id = p.conviventePersonId
LEFT JOIN followup fi ON fi.us = p.us AND fi.person_id = p.patient_id
LEFT JOIN followup fc ON fc.us = p.us AND fc.person_id = p.conviventePersonId
LEFT JOIN ${worker_allocations} a ON a.us = p.us AND a.person_id = p.patient_id
LEFT JOIN ${baseline_tests} b ON b.us = p.us AND b.person_id = p.conviventePersonId
LEFT JOIN ${followup_tests} t ON t.us = p.us AND t.person_id = p.conviventePersonId
LEFT JOIN ${not_found_reasons} n
    ON n.us = p.us AND n.patient_id = p.patient_id AND n.conviventePersonId = p.conviventePersonId
