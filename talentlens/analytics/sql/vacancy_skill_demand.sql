SELECT skill, count(*) AS offer_count, count(DISTINCT first_external_id) AS vacancy_count,
    1 - vacancy_count / offer_count AS repost_share
FROM ${offer_skills}
JOIN ${offer_repost_chains} USING (external_id)
GROUP BY skill
