-- Each listed contact with each contradiction in their follow-up.
WITH checked AS (
    SELECT
        us, conviventePersonId, patient_id,
        testAccepted = 'Sim' AND coalesce(testOferred, 'Não') = 'Não' AS accepted_without_offer,
        hivTestResultIdAfter IN (703, 664) AND coalesce(testAccepted, 'Não') = 'Não' AS tested_without_acceptance,
        testAccepted = 'Sim' AND testOferred = 'Sim' AND obsTesteAcceptedDate < obsTesteOferedDate
            AS accepted_before_offer,
        hivTestResultIdAfter IN (703, 664) AND hivTestDateAfter < allocationDate AS tested_before_allocation,
        patient_id = conviventePersonId AS own_contact
    FROM ${contact_line_list}
)
SELECT us, conviventePersonId, issue, patient_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (us, conviventePersonId, patient_id)) INTO NAME issue VALUE applies)
WHERE applies
