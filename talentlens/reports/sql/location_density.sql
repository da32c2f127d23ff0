SELECT dept_code, location, dept_population, count(*) AS nb_offres,
    round(nb_offres * 1e7 / nullif(dept_population, 0)) / 10 AS offres_par_million_hab
FROM job_offers
WHERE dept_population IS NOT NULL
GROUP BY dept_code, location, dept_population
ORDER BY nb_offres DESC, dept_code NULLS LAST, location NULLS LAST, dept_population
LIMIT 10
