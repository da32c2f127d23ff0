WITH compact AS (
    SELECT id AS external_id, replace(
        regexp_replace(lower(salaire.libelle), '[\s\p{Z}\x0b\x1c-\x1f\x85]', '', 'g'), ',', '.'
    ) AS label
    FROM ${first_sightings}
    WHERE salaire.libelle <> ''
),
amounts AS (
    SELECT external_id,
        CASE
            WHEN label LIKE 'annuel%' THEN 'year'
            WHEN label LIKE 'mensuel%' THEN 'month'
            WHEN label LIKE 'horaire%' THEN 'hour'
        END AS period,
        try_cast(regexp_extract(label, '(\d+(\.\d+)?)euro', 1) AS DOUBLE) AS opening,
        try_cast(regexp_extract(label, 'euros?à(\d+(\.\d+)?)', 1) AS DOUBLE) AS closing,
        try_cast(regexp_extract(label, 'sur(\d+(\.\d+)?)mois', 1) AS DOUBLE) AS paid_months,
        CASE WHEN opening IS NOT NULL THEN
            CASE period WHEN 'year' THEN 1 WHEN 'hour' THEN 1820
                WHEN 'month' THEN coalesce(paid_months, 12) END
        END AS factor
    FROM compact
)
SELECT external_id, period, least(opening, closing) * factor AS annual_min,
    greatest(opening, closing) * factor AS annual_max,
    coalesce(annual_min >= 10000 AND annual_max <= 500000, FALSE) AS plausible
FROM amounts
