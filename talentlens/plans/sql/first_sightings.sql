-- The earliest sighting of each offer that has an id.
SELECT * FROM raw_offers
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
