WITH busiest AS (
    SELECT dept_code, count(*) AS job_count
    FROM job_offers
    WHERE dept_code IS NOT NULL
    GROUP BY dept_code
    ORDER BY job_count DESC, dept_code
    LIMIT 20
)
SELECT dept_code, nom AS dept_name, population, job_count,
    round_even(job_count * 1e8 / population, 0) / 100 AS jobs_per_million_hab
FROM busiest
JOIN departments ON dep = dept_code
WHERE population > 0
ORDER BY job_count DESC, dept_code
