-- The links that pass every eligibility test.
SELECT * EXCLUDE (registered, enrolled, needs_test, ages_fit)
FROM ${assessed_links}
WHERE registered AND enrolled AND needs_test AND ages_fit
