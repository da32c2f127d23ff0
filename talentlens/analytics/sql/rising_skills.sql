WITH aged AS (
    SELECT id, date_diff('month', published_at, max(published_at) OVER ()) AS age FROM job_offers
),
counts AS (
    SELECT skill, count(*) FILTER (age < 6) AS recent_count,
        count(*) FILTER (age >= 6) AS earlier_count,
        (SELECT count(*) FROM aged WHERE age < 6) AS recent,
        (SELECT count(*) FROM aged WHERE age BETWEEN 6 AND 11) AS earlier
    FROM ${offer_skills}
    JOIN aged USING (id)
    WHERE age < 12
    GROUP BY skill
),
tested AS (
    SELECT *, (recent_count + earlier_count) / (recent + earlier) AS pooled,
        CASE WHEN recent > 0 AND earlier > 0 AND pooled < 1 THEN
            (recent_count / recent - earlier_count / earlier)
            / sqrt(pooled * (1 - pooled) * (1 / recent + 1 / earlier))
        END AS z_score
    FROM counts
)
SELECT skill, recent_count, earlier_count, z_score,
    CASE WHEN z_score > 1.96 THEN 'rising' WHEN z_score < -1.96 THEN 'falling' ELSE 'steady' END
        AS trend
FROM tested
