WITH written AS (
    SELECT DISTINCT id, unnest(regexp_split_to_array(
        lower(concat_ws(' ', intitule, description)), '[\s\p{Z}\x0b\x1c-\x1f\x85\-/;,.()\[\]]'
    )) AS token
    FROM ${first_sightings}
),
named AS (
    SELECT token, count(DISTINCT row_id) AS respondent_count
    FROM ${survey_skill_mentions}
    WHERE skill IS NULL AND length(token) >= 3
    GROUP BY token
),
tagged AS (SELECT DISTINCT external_id FROM ${tag_offer_skills})
SELECT token, count(*) AS offer_count, count(*) - count(external_id) AS untagged_count,
    respondent_count
FROM written
JOIN named USING (token)
LEFT JOIN tagged ON external_id = id
GROUP BY token, respondent_count
HAVING offer_count >= 3 AND respondent_count >= 3
