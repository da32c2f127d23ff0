-- The stored offers after upserting each row of `sightings` in the order of its `turn`.
WITH dictionary AS (FROM skill_aliases),
versions AS (
    SELECT *, 0 AS turn FROM job_offers
    UNION ALL BY NAME
    SELECT flat.*, turn FROM ${flat_offers} AS flat JOIN sightings USING (seq)
),
oldest AS (FROM versions QUALIFY turn = min(turn) OVER (PARTITION BY external_id)),
newest AS (FROM versions QUALIFY turn = max(turn) OVER (PARTITION BY external_id)),
named AS (
    SELECT external_id, name
    FROM job_offers
    JOIN job_offer_skills ON job_offer_id = job_offers.id
    JOIN skills ON skill_id = skills.id
    UNION
    SELECT id, canonical FROM ${alias_matches}
),
counted AS (SELECT external_id, count(*) AS skill_count FROM named GROUP BY external_id)
SELECT external_id, newest.title, oldest.company, oldest.location, oldest.dept_code,
    newest.dept_population, newest.salary_min, newest.salary_max, oldest.contract_type,
    oldest.source, oldest.published_at, coalesce(skill_count, 0) AS skill_count
FROM oldest
JOIN newest USING (external_id)
LEFT JOIN counted USING (external_id)
