WITH sightings AS (SELECT DISTINCT * FROM raw_offers WHERE id <> ''),
dictionary AS (FROM skill_aliases)
SELECT fetched_at::DATE AS poll_date, canonical AS skill, count(DISTINCT id) AS offer_count
FROM ${alias_matches}
JOIN sightings USING (seq, id)
GROUP BY ALL
