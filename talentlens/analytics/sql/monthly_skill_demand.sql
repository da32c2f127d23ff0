WITH totals AS (
    SELECT date_trunc('month', published_at)::DATE AS month, count(*) AS all_offers
    FROM job_offers
    WHERE published_at IS NOT NULL
    GROUP BY month
),
counts AS (
    SELECT skill, date_trunc('month', published_at)::DATE AS month, count(*) AS offers
    FROM ${offer_skills}
    WHERE published_at IS NOT NULL
    GROUP BY skill, month
),
calendar AS (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM totals),
grid AS (
    SELECT skill, unnest((FROM calendar))::DATE AS month FROM (SELECT DISTINCT skill FROM counts)
),
series AS (
    SELECT skill, month, coalesce(offers, 0) AS offer_count, offer_count / all_offers AS share
    FROM grid
    LEFT JOIN counts USING (skill, month)
    LEFT JOIN totals USING (month)
)
SELECT *, avg(offer_count) OVER (timeline ROWS 2 PRECEDING) AS moving_avg,
    offer_count - lag(offer_count, 12) OVER timeline AS year_change
FROM series
WINDOW timeline AS (PARTITION BY skill ORDER BY month)
