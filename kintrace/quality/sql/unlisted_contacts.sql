-- Contacts missing from the line list, by the furthest that any of their links gets.
SELECT
    us, conviventePersonId,
    CASE
        WHEN bool_or(registered AND enrolled AND needs_test) THEN 'ages_do_not_fit'
        WHEN bool_or(registered AND enrolled) THEN 'status_already_known'
        WHEN bool_or(registered) THEN 'index_not_enrolled'
        ELSE 'not_registered'
    END AS reason
FROM ${assessed_links} ANTI JOIN ${contact_line_list} USING (us, conviventePersonId)
GROUP BY us, conviventePersonId
