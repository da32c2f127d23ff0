WITH sightings AS (
    SELECT row_number() OVER (ORDER BY path, pos) AS seq, 1 AS turn, id, intitule, description,
        {nom: company} AS entreprise, {libelle: location, commune: commune} AS lieu_travail,
        {libelle: salary_label} AS salaire, contract_type AS type_contrat, date_creation
    FROM ${ingest_offer_files}
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY path, pos) = 1
)
SELECT * FROM ${merged_offers}
