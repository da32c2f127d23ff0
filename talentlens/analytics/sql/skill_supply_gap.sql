WITH shares AS (
    SELECT *, job_offer_count / nullif(sum(job_offer_count) OVER (), 0) AS demand,
        developer_usage_count / nullif(sum(developer_usage_count) OVER (), 0) AS usage,
        training_count / nullif(sum(training_count) OVER (), 0) AS teaching
    FROM ${skill_summaries}
)
SELECT skill, job_offer_count AS offer_count, training_count, developer_usage_count AS usage_count,
    demand / nullif(usage, 0) AS talent_gap, demand / nullif(teaching, 0) AS training_gap,
    job_offer_count > 0 AND training_count = 0 AS untaught
FROM shares
