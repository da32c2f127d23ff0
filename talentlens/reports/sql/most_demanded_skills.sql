SELECT name, category, count(DISTINCT job_offer_id) AS nb_offres
FROM skills
JOIN job_offer_skills ON skill_id = id
GROUP BY id, name, category
ORDER BY nb_offres DESC, name
LIMIT 10
