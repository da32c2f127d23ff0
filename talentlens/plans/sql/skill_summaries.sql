-- Every skill with its category and all measures of the market summary.
WITH busiest AS (
    SELECT skill_id, dept_code
    FROM job_offer_skills
    JOIN job_offers ON id = job_offer_id
    WHERE dept_code IS NOT NULL
    GROUP BY skill_id, dept_code
    QUALIFY row_number() OVER (PARTITION BY skill_id ORDER BY count(*) DESC, dept_code) = 1
)
SELECT name AS skill, category,
    (SELECT count(*) FROM job_offer_skills WHERE skill_id = skills.id) AS job_offer_count,
    coalesce(usage_count, 0) AS developer_usage_count,
    round_even(round(nullif(avg_salary_usd, 0) * 92, 6), 0) / 100 AS avg_salary_eur,
    (SELECT count(*) FROM training_skills WHERE skill_id = skills.id) AS training_count,
    dep AS top_dept, nom AS top_dept_name, population AS top_dept_population
FROM skills
LEFT JOIN survey_stats ON survey_stats.skill_id = skills.id AND year = 2025
LEFT JOIN busiest ON busiest.skill_id = skills.id
LEFT JOIN departments ON dep = dept_code
