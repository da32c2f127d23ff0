SELECT name AS skill, own.year, own.usage_count, round(own.avg_salary_usd) AS salaire_moyen_usd,
    own.usage_count / nullif(earlier.usage_count, 0) AS usage_ratio
FROM survey_stats AS own
JOIN skills ON skills.id = own.skill_id
LEFT JOIN survey_stats AS earlier ON earlier.skill_id = own.skill_id AND earlier.year = own.year - 1
ORDER BY skill, own.year
