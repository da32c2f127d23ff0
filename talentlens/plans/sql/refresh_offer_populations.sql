SELECT external_id, dept_code, dept_population AS old_population, population AS new_population
FROM job_offers
LEFT JOIN departments ON dep = dept_code
WHERE dept_population IS DISTINCT FROM population
