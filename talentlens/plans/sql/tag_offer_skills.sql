WITH sightings AS ${first_sightings},
dictionary AS (FROM skill_aliases)
SELECT DISTINCT id AS external_id, canonical AS skill FROM ${alias_matches}
