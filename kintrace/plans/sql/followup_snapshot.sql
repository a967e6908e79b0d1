-- Each person's latest offer, acceptance, card number, referral and treatment start.
WITH latest AS (
    SELECT *, CASE WHEN value_coded = 1065 THEN 'Sim' ELSE 'Não' END AS yes_or_no
    FROM obs
    WHERE voided = 0 AND obs_datetime::DATE <= ${monitoring}
        AND (concept_id = 1190
             OR concept_id IN (165266, 165267, 23781, 1460) AND obs_datetime::DATE >= ${start})
    QUALIFY row_number() OVER (
        PARTITION BY us, person_id, concept_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
)
SELECT
    us, person_id,
    max(yes_or_no) FILTER (concept_id = 165266) AS testOferred,
    max(obs_datetime) FILTER (concept_id = 165266) AS obsTesteOferedDate,
    max(yes_or_no) FILTER (concept_id = 165267) AS testAccepted,
    max(obs_datetime) FILTER (concept_id = 165267) AS obsTesteAcceptedDate,
    max(value_text) FILTER (concept_id = 23781) AS nidContact,
    max(value_text) FILTER (concept_id = 1460) AS referredHFName,
    max(value_datetime::DATE) FILTER (concept_id = 1190) AS artStartDate
FROM latest
GROUP BY ALL
