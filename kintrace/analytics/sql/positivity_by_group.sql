-- Tested contacts by kind of link, sex and age band, with every subtotal.
WITH result AS (
    SELECT
        CASE WHEN relationship = 21 THEN 'partner' ELSE 'family' END AS kind,
        CASE upper(trim(personContactGender, ' ')) WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'unknown' END AS gender,
        CASE
            WHEN personContactAge >= 50 THEN '50+'
            WHEN personContactAge >= 25 THEN '25-49'
            WHEN personContactAge >= 15 THEN '15-24'
            WHEN personContactAge >= 5 THEN '5-14'
            WHEN personContactAge >= 0 THEN '0-4'
            ELSE 'unknown'
        END AS band,
        hivTestResultIdAfter
    FROM ${contact_line_list}
    WHERE hivTestResultIdAfter IN (703, 664)
)
SELECT
    coalesce(kind, 'all') AS link, coalesce(gender, 'all') AS sex, coalesce(band, 'all') AS age_band,
    count(*) AS tested, count(*) FILTER (hivTestResultIdAfter = 703) AS positive, positive / tested AS positivity
FROM result
GROUP BY CUBE (kind, gender, band)
HAVING count(*) > 0
