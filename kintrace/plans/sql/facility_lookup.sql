-- Each facility's own location, and its district if it is listed exactly once.
WITH setting AS (SELECT us, unnest(properties, recursive := true) FROM facility),
place AS (SELECT us, unnest(locations, recursive := true) FROM facility)
SELECT
    f.us,
    (SELECT min(p.location_id)
     FROM place p JOIN setting s ON s.us = p.us AND s.property_value = p.name
     WHERE p.us = f.us AND s.property = 'default_location') AS location_id,
    count(o.us_names) AS district_rows,
    CASE WHEN count(o.us_names) = 1 THEN min(o.orgunit_parent) END AS distrito
FROM facility f LEFT JOIN org_units o ON o.us_names = f.us
GROUP BY f.us
