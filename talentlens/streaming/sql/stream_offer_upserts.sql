WITH sightings AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY seq) AS turn FROM raw_offers WHERE id <> ''
)
SELECT * FROM ${merged_offers}
