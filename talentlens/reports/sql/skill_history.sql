SELECT name, category, year, usage_count, round(avg_salary_usd) AS avg_salary_usd
FROM survey_stats
JOIN skills ON skills.id = skill_id
WHERE lower(name) LIKE 'qrx%'
ORDER BY year, name
