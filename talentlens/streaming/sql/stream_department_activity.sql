WITH windows AS (
    SELECT seq, left(lieu_travail.commune, 2) AS dept_code,
        fetched_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM raw_offers
    WHERE id <> '' AND lieu_travail.commune <> ''
)
SELECT window_start, dept_code, count(DISTINCT seq) AS sightings,
    sightings * 1e6 / population AS per_million
FROM windows
LEFT JOIN departments ON dep = dept_code AND population > 0
GROUP BY window_start, dept_code, population
