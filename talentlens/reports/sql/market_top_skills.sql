SELECT * REPLACE (coalesce(category, '') AS category)
FROM ${skill_summaries}
WHERE job_offer_count > 0
ORDER BY job_offer_count DESC, skill
LIMIT 20
