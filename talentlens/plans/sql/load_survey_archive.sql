WITH chosen_files AS (FROM landed_files WHERE kind = 'survey_archive'),
batch AS (
    SELECT skill, survey_year AS year, count(*) AS usage_count, avg(salary_usd) AS avg_salary_usd
    FROM ${landed_mentions}
    GROUP BY skill, survey_year
)
SELECT * FROM ${merged_statistics}
