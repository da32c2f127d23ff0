WITH kept AS (SELECT id FROM skills WHERE category IS DISTINCT FROM 'unknown'),
sizes (table_name, rows_before, rows_after) AS (
    SELECT 'skills', count(*), count(*) FILTER (id IN (FROM kept)) FROM skills
    UNION ALL
    SELECT 'survey_stats', count(*), count(*) FILTER (skill_id IN (FROM kept)) FROM survey_stats
    UNION ALL
    SELECT 'job_offer_skills', count(*),
        count(*) FILTER (skill_id IN (FROM kept) AND job_offer_id IN (SELECT id FROM job_offers))
    FROM job_offer_skills
    UNION ALL
    SELECT 'training_skills', count(*),
        count(*) FILTER (skill_id IN (FROM kept) AND training_id IN (SELECT id FROM trainings))
    FROM training_skills
)
SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted, rows_after FROM sizes
