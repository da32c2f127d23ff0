WITH old_summary AS ${skill_summaries},
expired AS (SELECT id FROM job_offers WHERE published_at < TIMESTAMP '2025-06-30 12:00:00'),
remaining AS (FROM job_offer_skills WHERE job_offer_id NOT IN (FROM expired)),
new_summary AS (WITH job_offer_skills AS (FROM remaining) FROM ${skill_summaries})
SELECT skill,
    old_summary.job_offer_count AS old_offer_count, new_summary.job_offer_count AS new_offer_count,
    old_summary.top_dept AS old_top_dept, new_summary.top_dept AS new_top_dept
FROM old_summary
JOIN new_summary USING (skill)
WHERE new_offer_count < old_offer_count
