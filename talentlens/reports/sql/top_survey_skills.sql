SELECT name, category, year, usage_count, round(avg_salary_usd) AS avg_salary_usd
FROM survey_stats
JOIN skills ON skills.id = skill_id
WHERE year = 2025
ORDER BY usage_count DESC NULLS FIRST, name
LIMIT 50
