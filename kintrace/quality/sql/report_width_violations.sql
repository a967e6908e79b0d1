-- Report values longer than their destination column.
SELECT
    site AS us, conviventePersonId, column_name,
    CASE
        WHEN column_name IN ('allocatedToUserName', 'us', 'distrito') THEN 255
        WHEN column_name IN ('allocatedToPersonName', 'personContactName', 'personIndexName') THEN 152
        ELSE 50
    END AS max_length,
    length(content)::INT AS actual_length
FROM (
    UNPIVOT (SELECT *, us AS site FROM ${index_case_report})
    ON relacionamentoComIndice, personContactGender, personIndexGender, nidIndex, telefone,
        allocatedToPersonName, personContactName, personIndexName, allocatedToUserName, us, distrito
    INTO NAME column_name VALUE content
)
WHERE actual_length > max_length
