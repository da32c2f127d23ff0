SELECT skill AS name, count(*) AS nb_offres,
    round(avg((salary_min::BIGINT + salary_max) / 2))::BIGINT AS salaire_moyen_eur
FROM ${offer_skills}
WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
GROUP BY skill
HAVING nb_offres >= 3
ORDER BY salaire_moyen_eur DESC, name
LIMIT 10
