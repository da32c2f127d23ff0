-- The rows of `dictionary` that each row of `sightings` names. The caller defines both.
WITH texts AS (
    SELECT seq, id, lower(coalesce(intitule, '') || ' ' || coalesce(description, '')) AS text,
        regexp_split_to_array(text, '[\s\p{Z}\x0b\x1c-\x1f\x85\-/;,.()\[\]]') AS tokens
    FROM sightings
)
SELECT seq, id, alias, canonical
FROM texts
JOIN dictionary ON if(contains(alias, ' '), contains(text, alias), list_contains(tokens, alias))
