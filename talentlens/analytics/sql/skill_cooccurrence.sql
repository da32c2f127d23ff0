WITH asked AS (SELECT *, count(*) OVER (PARTITION BY skill) AS offers FROM ${asked_skills})
SELECT a.skill AS skill_a, b.skill AS skill_b, a.offers AS offers_a, b.offers AS offers_b,
    count(*) AS offers_both,
    offers_both * (SELECT count(DISTINCT job_offer_id) FROM asked) / (offers_a * offers_b) AS lift,
    offers_both / (offers_a + offers_b - offers_both) AS jaccard
FROM asked AS a
JOIN asked AS b ON a.job_offer_id = b.job_offer_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.offers, b.offers
HAVING offers_both >= 3
