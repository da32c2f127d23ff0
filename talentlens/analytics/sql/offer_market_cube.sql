WITH offers AS (
    SELECT *, date_trunc('month', published_at)::DATE AS month,
        if(salary_min BETWEEN 10000 AND salary_max, (salary_min::BIGINT + salary_max) / 2, NULL)
            AS midpoint
    FROM job_offers
)
SELECT grouping(dept_code, contract_type, month)::INTEGER AS grain, dept_code, contract_type, month,
    count(*) AS offer_count, count(DISTINCT company) AS company_count,
    count(midpoint) AS salaried_count, avg(midpoint) AS avg_salary
FROM offers
GROUP BY CUBE (dept_code, contract_type, month)
HAVING offer_count > 0
