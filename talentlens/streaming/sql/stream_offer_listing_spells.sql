WITH compared AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 168 HOUR AS has_returned
    FROM (SELECT DISTINCT id, seq, fetched_at, keyword FROM raw_offers WHERE id <> '')
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (has_returned) OVER in_order AS spell
    FROM compared
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, seq)
)
SELECT id AS external_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS sightings, count(DISTINCT keyword) AS keyword_count
FROM numbered
GROUP BY id, spell
