WITH responses AS (
    SELECT path, json_extract(if(json_valid(content), content, '{}'), '$.resultats[*]') AS offers
    FROM landed_files
    WHERE kind = 'offers'
),
offers AS (
    SELECT path, generate_subscripts(offers, 1) - 1 AS pos, unnest(offers) AS offer FROM responses
)
SELECT path, pos::INTEGER AS pos, offer ->> '$.id' AS id, offer ->> '$.intitule' AS intitule,
    offer ->> '$.description' AS description, offer ->> '$.entreprise.nom' AS company,
    offer ->> '$.lieuTravail.libelle' AS location, offer ->> '$.lieuTravail.commune' AS commune,
    offer ->> '$.salaire.libelle' AS salary_label, offer ->> '$.typeContrat' AS contract_type,
    offer ->> '$.dateCreation' AS date_creation
FROM offers
