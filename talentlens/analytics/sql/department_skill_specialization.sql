WITH counts AS (
    SELECT dept_code, skill, count(*) AS offer_count,
        sum(count(*)) OVER (PARTITION BY dept_code) AS of_department,
        sum(count(*)) OVER (PARTITION BY skill) AS of_skill,
        sum(count(*)) OVER () AS total
    FROM ${offer_skills}
    WHERE dept_code IS NOT NULL
    GROUP BY dept_code, skill
)
SELECT dept_code, nom AS dept_name, (row_number() OVER best_first)::INTEGER AS rank, skill,
    offer_count, offer_count * total / (of_department * of_skill) AS quotient
FROM counts
LEFT JOIN departments ON dep = dept_code
WHERE offer_count >= 3
WINDOW best_first AS (
    PARTITION BY dept_code ORDER BY offer_count / of_skill DESC, offer_count DESC, skill
)
QUALIFY rank <= 5
