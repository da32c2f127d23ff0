-- The cells of each CSV record beside its file's header, which is record 1.
WITH files AS (
    SELECT path, kind, survey_year,
        regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM ${survey_files}
),
records AS (
    SELECT path, kind, survey_year, generate_subscripts(records, 1) AS record_number,
        unnest(records) AS record
    FROM files
),
decoded AS (
    SELECT * EXCLUDE (record), [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)
    ] AS cells
    FROM records
)
SELECT *, first(cells) OVER (PARTITION BY path ORDER BY record_number) AS header FROM decoded
