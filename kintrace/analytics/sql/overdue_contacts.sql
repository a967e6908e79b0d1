-- Living contacts still untested 30 days after allocation, queued per worker.
SELECT
    us, conviventePersonId, allocatedToUserName,
    row_number() OVER (PARTITION BY us, allocatedToUserName ORDER BY allocationDate, conviventePersonId)
        AS queue_position,
    (${monitoring} - allocationDate)::INT AS days_waiting,
    personContactName, indexAddress, telefone, notFoundReason
FROM ${contact_line_list}
WHERE ${monitoring} - allocationDate >= 30
    AND coalesce(hivTestResultIdAfter, 1067) = 1067
    AND coalesce(notFoundReason, '') NOT LIKE '%Óbito%'
