WITH sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_at::DATE) AS turn
    FROM raw_offers
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at::DATE ORDER BY seq) = 1
)
SELECT * EXCLUDE (skill_count),
    (SELECT count(*) FROM sightings WHERE id = external_id) AS run_count, skill_count
FROM ${merged_offers}
