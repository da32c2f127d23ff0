WITH delivered AS (
    SELECT seq, fetched_at, keyword, nullif(id, '') AS offer, fetched_at::DATE AS poll_date,
        count(*) AS deliveries
    FROM raw_offers
    GROUP BY ALL
),
judged AS (
    SELECT *, poll_date < max(poll_date) OVER (ORDER BY seq) AS is_late,
        row_number() OVER (PARTITION BY offer ORDER BY fetched_at, seq) = 1 AS is_new,
        count(DISTINCT keyword) OVER (PARTITION BY offer) = 1 AS is_exclusive
    FROM delivered
)
SELECT keyword, poll_date, count(*) AS sightings, sum(deliveries - 1)::BIGINT AS copies,
    count(DISTINCT offer) AS offer_count, count(offer) FILTER (is_new) AS new_offers,
    count(DISTINCT offer) FILTER (is_exclusive) AS exclusive_offers,
    count(*) FILTER (is_late) AS late_rows
FROM judged
GROUP BY keyword, poll_date
