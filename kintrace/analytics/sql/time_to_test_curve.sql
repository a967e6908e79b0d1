-- The Kaplan-Meier share of contacts still untested, per facility and days since allocation.
WITH wait AS (
    SELECT
        us, coalesce(hivTestResultIdAfter IN (703, 664), false) AS ended,
        (CASE WHEN ended THEN hivTestDateAfter ELSE ${monitoring} END - allocationDate)::INT AS days
    FROM ${contact_line_list}
),
step AS (
    SELECT
        us, days, (SELECT count(*) FROM wait o WHERE o.us = w.us AND o.days >= w.days) AS at_risk,
        count(*) AS tested
    FROM wait w
    WHERE ended AND days >= 0
    GROUP BY us, days
)
SELECT *, product(1 - tested / at_risk) OVER (PARTITION BY us ORDER BY days) AS untested_share FROM step
