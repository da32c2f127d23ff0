WITH RECURSIVE demand AS (
    SELECT skill_id, count(*) AS links
    FROM job_offer_skills
    WHERE skill_id IN (SELECT id FROM skills)
    GROUP BY skill_id
),
lessons AS (
    SELECT DISTINCT url, title, duration_months, skill_id, links
    FROM training_skills
    JOIN trainings ON id = training_id
    JOIN demand USING (skill_id)
),
chosen (step, url, title, gain, covered) AS (
    SELECT 0, '', '', 0::BIGINT, []::BIGINT[]
    UNION ALL (
        SELECT step + 1, lessons.url, lessons.title, sum(links), covered || list(skill_id)
        FROM chosen
        JOIN lessons ON NOT list_contains(covered, skill_id)
        WHERE step < 10
        GROUP BY step, covered, lessons.url, lessons.title, duration_months
        ORDER BY sum(links) DESC, duration_months NULLS LAST, lessons.url
        LIMIT 1
    )
)
SELECT step, url, title, gain,
    sum(gain) OVER (ORDER BY step) / (SELECT sum(links) FROM demand) AS covered_share
FROM chosen
WHERE step > 0
