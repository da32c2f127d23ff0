-- Landed CSV exports whose year is known.
SELECT * FROM (
    SELECT path, kind, ltrim(content, chr(65279)) AS content,
        if(
            kind = 'survey_latest', 2025,
            try_cast(regexp_extract(split_part(path, '/', -1), '\d{4}') AS INTEGER)
        ) AS survey_year
    FROM landed_files
    WHERE kind IN ('survey_latest', 'survey_archive')
)
WHERE survey_year IS NOT NULL
