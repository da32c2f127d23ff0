WITH unknown_answers AS (
    SELECT token AS value, count(*) AS mentions
    FROM ${survey_skill_mentions}
    WHERE skill IS NULL AND length(token) >= 5
    GROUP BY token
),
-- levenshtein counts bytes, so wider characters are swapped for capitals, which neither side has.
measured AS (
    SELECT *, regexp_replace(value || alias, '[\x00-\x7f]', '', 'g') AS wide,
        levenshtein(
            translate(value, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(alias, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INTEGER AS distance
    FROM unknown_answers
    JOIN skill_aliases ON abs(length(value) - length(alias)) <= 2
)
SELECT value, alias, canonical, distance, mentions
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY value ORDER BY distance, alias) = 1
