WITH advertised AS (
    SELECT skill, count(*) AS offer_count,
        quantile_cont((salary_min::BIGINT + salary_max) / 2, [0.25, 0.5, 0.75]) AS quartiles
    FROM ${offer_skills}
    WHERE salary_min BETWEEN 10000 AND salary_max
    GROUP BY skill
    HAVING offer_count >= 3
)
SELECT skill, offer_count, quartiles[1] AS p25, quartiles[2] AS p50, quartiles[3] AS p75,
    nullif(avg_salary_usd, 0) * 0.92 AS survey_eur, p50 / survey_eur AS offer_to_survey
FROM advertised
JOIN skills ON name = skill
LEFT JOIN survey_stats ON skill_id = skills.id AND year = 2025
