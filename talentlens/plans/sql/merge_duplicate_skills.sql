WITH members AS (
    SELECT id AS skill_id, arg_min(name, id) OVER (PARTITION BY lower(name)) AS skill FROM skills
)
SELECT skill, count(*) - 1 AS merged_count,
    (
        SELECT count(DISTINCT job_offer_id) FROM job_offer_skills JOIN members USING (skill_id)
        WHERE members.skill = survivors.skill
    ) AS offer_count,
    (
        SELECT count(DISTINCT training_id) FROM training_skills JOIN members USING (skill_id)
        WHERE members.skill = survivors.skill
    ) AS training_count,
    (
        SELECT count(DISTINCT year) FROM survey_stats JOIN members USING (skill_id)
        WHERE members.skill = survivors.skill
    ) AS year_count
FROM members AS survivors
GROUP BY skill
