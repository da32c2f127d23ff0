WITH sightings AS (SELECT DISTINCT * FROM raw_offers),
checked AS (
    SELECT seq, unnest([
        if(coalesce(id, '') = '', 'missing_id', NULL),
        if(length(id) > 50, 'long_id', NULL),
        if(length(title) > 255, 'long_title', NULL),
        if(length(company) > 255, 'long_company', NULL),
        if(length(location) > 255, 'long_location', NULL),
        if(length(contract_type) > 50, 'long_contract', NULL),
        if(date_creation IS NOT NULL AND published_at IS NULL, 'bad_date', NULL),
        if(has_range AND (salary_min IS NULL OR salary_max IS NULL), 'salary_overflow', NULL)
    ]) AS rule
    FROM sightings
    JOIN ${flat_offers} USING (seq)
)
SELECT seq, rule FROM checked WHERE rule IS NOT NULL
