-- Referral, card number and treatment start of each positive contact.
SELECT
    l.us, l.conviventePersonId, l.hivTestDateAfter,
    coalesce(replace(l.referredHFName, ' ', ''), '') <> '' AS referred,
    EXISTS (
        SELECT 1 FROM ${patient_cards} WHERE card = upper(regexp_replace(l.nidContact, '[^A-Za-z0-9]', '', 'g'))
    ) AS card_on_file,
    s.artStartDate AS treatment_start,
    (s.artStartDate - l.hivTestDateAfter)::INT AS days_to_start,
    CASE
        WHEN days_to_start IS NULL THEN 'not_started' WHEN days_to_start < 0 THEN 'already_treated' ELSE 'started'
    END AS status
FROM ${contact_line_list} l
LEFT JOIN ${followup_snapshot} s ON s.us = l.us AND s.person_id = l.conviventePersonId
WHERE l.hivTestResultIdAfter = 703
