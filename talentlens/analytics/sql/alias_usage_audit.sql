WITH sightings AS ${first_sightings},
dictionary AS (FROM skill_aliases),
matches AS (
    SELECT alias, count(*) OVER (PARTITION BY id, canonical) AS spellings FROM ${alias_matches}
),
answers AS (SELECT token AS alias, count(*) AS hits FROM ${survey_skill_mentions} GROUP BY token)
SELECT alias, canonical,
    contains(alias, ' ') OR NOT regexp_matches(alias, '[\s\p{Z}\x0b\x1c-\x1f\x85\-/;,.()\[\]]')
        AS matchable,
    count(spellings) AS offer_hits, count(*) FILTER (spellings = 1) AS sole_hits,
    coalesce(hits, 0) AS survey_hits
FROM dictionary
LEFT JOIN matches USING (alias)
LEFT JOIN answers USING (alias)
GROUP BY ALL
