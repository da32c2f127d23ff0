SELECT title, coalesce(domain, '') AS domain, coalesce(level, '') AS level, duration_months,
    coalesce(provider, '') AS provider, url
FROM trainings
ORDER BY trainings.domain NULLS LAST, title NULLS LAST, url
