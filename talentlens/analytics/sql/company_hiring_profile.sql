WITH asked AS (SELECT company, skill, count(*) AS offers FROM ${offer_skills} GROUP BY ALL),
wanted AS (
    SELECT company, count(*) AS skills, first(skill ORDER BY offers DESC, skill) AS top_skill
    FROM asked
    GROUP BY company
)
SELECT company, count(*) AS offer_count, count(DISTINCT dept_code) AS dept_count,
    min(published_at) AS first_published, max(published_at) AS last_published,
    count(*) FILTER (contract_type = 'CDI') / count(*) AS permanent_share,
    coalesce(skills, 0) AS skill_count, top_skill
FROM job_offers
LEFT JOIN wanted USING (company)
WHERE company IS NOT NULL
GROUP BY ALL
