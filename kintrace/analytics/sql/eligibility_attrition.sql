-- Per facility, the contacts with a link that has passed every test so far.
SELECT
    us,
    count(DISTINCT conviventePersonId) AS linked,
    count(DISTINCT conviventePersonId) FILTER (l.registered) AS registered,
    count(DISTINCT conviventePersonId) FILTER (l.registered AND l.enrolled) AS enrolled,
    count(DISTINCT conviventePersonId) FILTER (l.registered AND l.enrolled AND l.needs_test) AS needs_test,
    count(DISTINCT conviventePersonId) FILTER (l.registered AND l.enrolled AND l.needs_test AND l.ages_fit)
        AS eligible
FROM facility LEFT JOIN ${assessed_links} l USING (us)
GROUP BY us
