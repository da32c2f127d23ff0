WITH respondents AS (
    SELECT DISTINCT row_id, survey_year, skill, salary_usd
    FROM ${survey_skill_mentions}
    WHERE skill IS NOT NULL AND question <> 'tools_tech'
)
SELECT skill, survey_year, count(*) AS usage_count, avg(salary_usd) AS avg_salary_usd
FROM respondents
GROUP BY skill, survey_year
