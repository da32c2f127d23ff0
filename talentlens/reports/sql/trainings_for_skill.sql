SELECT title, coalesce(domain, '') AS domain, coalesce(level, '') AS level, duration_months,
    coalesce(provider, '') AS provider, url
FROM training_skills
JOIN trainings ON trainings.id = training_id
JOIN skills ON skills.id = skill_id
WHERE lower(name) LIKE 'qrx%'
ORDER BY trainings.domain NULLS LAST, url
