WITH paid AS (
    SELECT DISTINCT row_id, skill, salary_usd
    FROM ${survey_skill_mentions}
    WHERE skill IS NOT NULL AND salary_usd > 0
),
practice AS (
    SELECT row_id, survey_year,
        try_cast(regexp_extract(years_code, '^\d+$') AS DOUBLE) AS practised
    FROM survey_responses
)
SELECT skill, survey_year,
    CASE
        WHEN practised <= 2 THEN '0-2'
        WHEN practised <= 5 THEN '3-5'
        WHEN practised <= 10 THEN '6-10'
        WHEN practised > 10 THEN '11+'
        ELSE 'unknown'
    END AS band,
    count(*) AS respondents, median(salary_usd) AS median_usd, avg(salary_usd) AS mean_usd
FROM paid
JOIN practice USING (row_id)
GROUP BY ALL
HAVING respondents >= 3
