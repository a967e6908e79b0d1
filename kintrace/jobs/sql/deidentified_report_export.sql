-- Every report row with tokens for its two people, and its traits unless fewer than five rows share them.
WITH described AS (
    SELECT
        *,
        CASE WHEN relationship = 21 THEN 'partner' ELSE 'family' END AS kind,
        CASE upper(trim(personContactGender, ' ')) WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'unknown' END AS gender,
        CASE
            WHEN personContactAge >= 50 THEN '50+'
            WHEN personContactAge >= 25 THEN '25-49'
            WHEN personContactAge >= 15 THEN '15-24'
            WHEN personContactAge >= 5 THEN '5-14'
            WHEN personContactAge >= 0 THEN '0-4'
            ELSE 'unknown'
        END AS band
    FROM ${index_case_report}
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY distrito, periodo_alocacao, kind, gender, band) < 5 AS masked FROM described
)
SELECT
    sha256(concat_ws('|', 'example', us, conviventePersonId)) AS contact_token,
    sha256(concat_ws('|', 'example', us, patient_id)) AS index_token,
    CASE WHEN NOT masked THEN distrito END AS distrito,
    CASE WHEN NOT masked THEN periodo_alocacao END AS periodo_alocacao,
    CASE WHEN NOT masked THEN kind END AS link,
    CASE WHEN NOT masked THEN gender END AS sex,
    CASE WHEN NOT masked THEN band END AS age_band,
    hivTestResultAfter,
    masked
FROM sized
