-- The latest standing answers on each of three days, worked out afresh, and when the last one took over.
WITH snapshot AS (
    SELECT *
    FROM (SELECT *, unnest([DATE '2024-12-31', DATE '2025-01-31', DATE '2025-02-28']) AS day FROM obs)
    WHERE date_created::DATE <= day AND (voided = 0 OR date_voided::DATE > day)
    QUALIFY row_number() OVER (
        PARTITION BY day, us, person_id, concept_id ORDER BY obs_datetime DESC, obs_id DESC) = 1
)
SELECT
    s.us, s.person_id, s.concept_id, s.obs_id, s.obs_datetime, s.value_coded, s.value_datetime, s.value_text,
    CASE WHEN january.day IS NULL THEN s.day ELSE coalesce(december.day, january.day) END AS changed_on
FROM snapshot s
LEFT JOIN snapshot january ON january.us = s.us AND january.obs_id = s.obs_id AND january.day = '2025-01-31'
LEFT JOIN snapshot december ON december.us = s.us AND december.obs_id = s.obs_id AND december.day = '2024-12-31'
WHERE s.day = '2025-02-28'
