SELECT skill, (row_number() OVER best_first)::INTEGER AS rank,
    external_id, title, company, location, salary_min, salary_max
FROM ${offer_skills}
WHERE salary_min IS NOT NULL
WINDOW best_first AS (PARTITION BY skill ORDER BY salary_min DESC, external_id)
QUALIFY rank <= 10
