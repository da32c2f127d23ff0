WITH sightings AS ${first_sightings}
SELECT * EXCLUDE (seq, has_range) FROM ${flat_offers}
