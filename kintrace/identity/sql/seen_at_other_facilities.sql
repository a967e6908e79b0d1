-- The report's people with their latest visit under the same identity at another facility.
WITH report AS MATERIALIZED (SELECT us, patient_id, conviventePersonId FROM ${index_case_report}),
identity AS MATERIALIZED (SELECT * FROM ${cross_facility_identities}),
listed AS (
    SELECT us, person_id, CASE WHEN count(*) = 2 THEN 'both' ELSE min(role) END AS role
    FROM (
        SELECT us, patient_id AS person_id, 'index' AS role FROM report
        UNION
        SELECT us, conviventePersonId, 'contact' FROM report
    )
    GROUP BY ALL
),
other AS MATERIALIZED (
    SELECT l.*, b.us AS other_us, b.patient_id AS other_patient_id
    FROM listed l
    JOIN identity a ON a.us = l.us AND a.patient_id = l.person_id
    JOIN identity b ON b.master_us = a.master_us AND b.master_patient_id = a.master_patient_id AND b.us <> a.us
),
visit AS (SELECT * FROM encounter WHERE voided = 0 AND encounter_datetime::DATE <= ${monitoring})
SELECT
    o.*, v.encounter_datetime AS last_seen_elsewhere,
    (SELECT max(encounter_datetime) FROM visit h WHERE h.us = o.us AND h.patient_id = o.person_id) AS last_seen_here,
    coalesce(
        (SELECT max(encounter_datetime) FROM visit h WHERE h.us = o.us AND h.patient_id = o.person_id)
            < v.encounter_datetime,
        true) AS moved,
    (
        SELECT min(t.obs_datetime::DATE)
        FROM other p JOIN obs t ON t.us = p.other_us AND t.person_id = p.other_patient_id
        WHERE p.us = o.us AND p.person_id = o.person_id AND t.voided = 0 AND t.concept_id IN (23779, 23780)
            AND t.value_coded = 703 AND t.obs_datetime::DATE <= ${monitoring}
    ) AS positive_elsewhere
FROM other o JOIN visit v ON v.us = o.other_us AND v.patient_id = o.other_patient_id
QUALIFY row_number() OVER (
    PARTITION BY o.us, o.person_id ORDER BY v.encounter_datetime DESC, o.other_us, o.other_patient_id) = 1
