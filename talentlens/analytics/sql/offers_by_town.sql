WITH spellings AS (
    SELECT lieu_travail.commune AS commune, lieu_travail.libelle AS spelling, count(*) AS uses
    FROM ${first_sightings}
    WHERE lieu_travail.commune <> ''
    GROUP BY ALL
),
towns AS (
    SELECT commune, left(commune, 2) AS dept_code, count(spelling) AS label_count,
        first(spelling ORDER BY uses DESC, spelling) FILTER (spelling IS NOT NULL) AS label,
        sum(uses)::BIGINT AS offer_count
    FROM spellings
    GROUP BY commune
)
SELECT commune, label, label_count, dept_code, nom AS dept_name, offer_count,
    offer_count / sum(offer_count) OVER (PARTITION BY dept_code) AS dept_share
FROM towns
LEFT JOIN departments ON dep = dept_code
