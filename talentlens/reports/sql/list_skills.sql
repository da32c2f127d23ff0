SELECT skill AS name, coalesce(category, '') AS category, job_offer_count, developer_usage_count,
    avg_salary_eur, training_count
FROM ${skill_summaries}
ORDER BY job_offer_count DESC, name
