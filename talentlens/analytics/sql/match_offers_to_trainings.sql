WITH needs AS (SELECT DISTINCT external_id, skill FROM ${offer_skills}),
best AS (
    SELECT external_id, url, count(DISTINCT skill) AS shared
    FROM needs
    JOIN skills ON name = skill
    JOIN training_skills ON skill_id = skills.id
    JOIN trainings ON trainings.id = training_id
    GROUP BY external_id, url, duration_months
    QUALIFY row_number() OVER (
        PARTITION BY external_id ORDER BY shared DESC, duration_months NULLS LAST, url
    ) = 1
)
SELECT external_id, count(*) AS skills_needed, url AS training_url,
    coalesce(shared, 0) AS skills_covered
FROM needs
LEFT JOIN best USING (external_id)
GROUP BY ALL
