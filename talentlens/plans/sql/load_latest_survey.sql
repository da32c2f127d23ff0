WITH chosen_files AS (FROM landed_files WHERE kind = 'survey_latest'),
respondents AS (
    SELECT DISTINCT row_id, survey_year, skill, salary_usd
    FROM ${landed_mentions}
    WHERE question <> 'tools_tech'
),
batch AS (
    SELECT skill, survey_year AS year, count(*) AS usage_count,
        round_even(round(avg(salary_usd) * 100, 6), 0) / 100 AS avg_salary_usd
    FROM respondents
    GROUP BY skill, survey_year
)
SELECT * FROM ${merged_statistics}
