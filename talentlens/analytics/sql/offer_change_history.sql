WITH sightings AS (
    SELECT DISTINCT id AS external_id, fetched_at, seq, {
        title: intitule, company: entreprise.nom, salary_label: salaire.libelle,
        contract_type: type_contrat
    } AS tracked
    FROM raw_offers
    WHERE id <> ''
),
compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER in_order AS changed
    FROM sightings
    WINDOW in_order AS (PARTITION BY external_id ORDER BY fetched_at, seq)
),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER in_order)::INTEGER AS version
    FROM compared
    WINDOW in_order AS (PARTITION BY external_id ORDER BY fetched_at, seq)
)
SELECT external_id, version, tracked.title, tracked.company, tracked.salary_label,
    tracked.contract_type, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY external_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY external_id, version, tracked
