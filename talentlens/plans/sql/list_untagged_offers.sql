SELECT id AS external_id, coalesce(intitule, '') AS title
FROM ${first_sightings}
WHERE id NOT IN (SELECT external_id FROM ${tag_offer_skills})
