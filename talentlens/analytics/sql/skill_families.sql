WITH RECURSIVE pairs AS (
    FROM ${skill_cooccurrence} WHERE offers_both * 10 >= offers_a + offers_b - offers_both
),
ties AS (SELECT skill_a, skill_b FROM pairs UNION ALL SELECT skill_b, skill_a FROM pairs),
reached AS (
    SELECT name AS skill, name AS relative FROM skills
    UNION
    SELECT skill, skill_b FROM reached JOIN ties ON skill_a = relative
)
SELECT skill, min(relative) AS family, count(*) AS family_size FROM reached GROUP BY skill
