-- Per facility and foreign key, the values that have no target.
WITH pointer (us, reference, target, id) AS (
    SELECT us, 'obs.person_id', 'person', person_id FROM obs
    UNION ALL SELECT us, 'obs.encounter_id', 'encounter', encounter_id FROM obs
    UNION ALL SELECT us, 'obs.obs_group_id', 'obs', obs_group_id FROM obs
    UNION ALL SELECT us, 'encounter.patient_id', 'person', patient_id FROM encounter
    UNION ALL SELECT us, 'relationship.person_a', 'person', person_a FROM relationship
    UNION ALL SELECT us, 'relationship.person_b', 'person', person_b FROM relationship
    UNION ALL SELECT us, 'cohort_member.patient_id', 'person', patient_id FROM cohort_member
),
existing (us, target, id, found) AS (
    SELECT us, 'person', person_id, true FROM person
    UNION SELECT us, 'encounter', encounter_id, true FROM encounter
    UNION SELECT us, 'obs', obs_id, true FROM obs
)
SELECT
    us, reference, count(*) AS checked_rows,
    count(*) FILTER (found IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (found IS NULL) AS missing_ids
FROM pointer LEFT JOIN existing USING (us, target, id)
WHERE id IS NOT NULL
GROUP BY ALL
