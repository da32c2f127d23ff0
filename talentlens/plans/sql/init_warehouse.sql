WITH sizes (table_name, row_count) AS (
    SELECT 'departments', count(*) FROM departments
    UNION ALL SELECT 'skills', count(*) FROM skills
    UNION ALL SELECT 'job_offers', count(*) FROM job_offers
    UNION ALL SELECT 'job_offer_skills', count(*) FROM job_offer_skills
    UNION ALL SELECT 'survey_stats', count(*) FROM survey_stats
    UNION ALL SELECT 'trainings', count(*) FROM trainings
    UNION ALL SELECT 'training_skills', count(*) FROM training_skills
    UNION ALL SELECT 'market_summary', 0
)
SELECT if(table_name = 'departments', 'demographics', 'warehouse') AS store, table_name, row_count,
    0::BIGINT AS rows_differing
FROM sizes
