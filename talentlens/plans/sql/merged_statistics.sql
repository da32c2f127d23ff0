-- The stored statistics by skill name, with the rows of `batch` in place of theirs.
WITH stored AS (
    SELECT name AS skill, year, usage_count, avg_salary_usd
    FROM survey_stats
    JOIN skills ON skill_id = skills.id
)
SELECT *, TRUE AS loaded FROM batch
UNION ALL
SELECT *, FALSE FROM stored ANTI JOIN batch USING (skill, year)
