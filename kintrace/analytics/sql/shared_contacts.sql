-- Contacts linked to two or more index patients other than themselves.
SELECT
    us, conviventePersonId,
    count(DISTINCT patient_id) AS index_patients,
    count(DISTINCT patient_id) FILTER (relationship = 21) AS partner_indexes,
    min(data_aceita) AS first_named,
    max(data_aceita) AS last_named,
    array_to_string(list_sort(list(DISTINCT relationship)), ',') AS link_types
FROM ${index_contacts} JOIN ${index_cases} USING (us, patient_id)
WHERE patient_id <> conviventePersonId
GROUP BY us, conviventePersonId
HAVING index_patients >= 2
