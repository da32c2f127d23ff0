WITH cells AS (
    SELECT path, survey_year, record_number, unnest(header) AS column_name, unnest(cells) AS cell
    FROM ${survey_records}
)
SELECT column_name, min(survey_year) AS first_year, max(survey_year) AS last_year,
    count(DISTINCT survey_year) AS year_count, count(DISTINCT path) AS file_count,
    year_count = (SELECT count(DISTINCT survey_year) FROM ${survey_files}) AS stable,
    count(*) FILTER (record_number > 1) AS record_count,
    count(*) FILTER (record_number > 1 AND cell NOT IN ('', 'NA')) AS answered_count
FROM cells
WHERE column_name IS NOT NULL
GROUP BY column_name
