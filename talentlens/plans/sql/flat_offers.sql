-- The stored columns of each row of `sightings`, which the caller defines.
WITH parsed AS (
    SELECT *,
        nullif(left(lieu_travail.commune, 2), '') AS dept_code,
        regexp_extract(
            regexp_replace(salaire.libelle, '[\s\p{Z}\x0b\x1c-\x1f\x85]', ' ', 'g'),
            '(\d+)(?:\.\d+)? *Euros? *à *(\d+)', ['low', 'high']
        ) AS bounds,
        regexp_full_match(
            date_creation,
            '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        ) AND NOT starts_with(date_creation, '0000') AS is_iso
    FROM sightings
)
SELECT seq, id AS external_id, coalesce(intitule, '') AS title, entreprise.nom AS company,
    lieu_travail.libelle AS location, dept_code, population AS dept_population,
    try_cast(bounds.low AS INTEGER) AS salary_min, try_cast(bounds.high AS INTEGER) AS salary_max,
    type_contrat AS contract_type, 'job_board' AS source,
    try_cast(if(is_iso, regexp_extract(date_creation, '^.{10}(T[\d:.]+)?'), NULL) AS TIMESTAMP)
        AS published_at,
    bounds.low <> '' AS has_range
FROM parsed
LEFT JOIN departments ON dep = dept_code
