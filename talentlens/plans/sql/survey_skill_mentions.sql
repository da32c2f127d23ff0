WITH cells AS (
    SELECT row_id, survey_year, try_cast(converted_comp_yearly AS DOUBLE) AS pay,
        unnest(['language', 'database', 'platform', 'webframe', 'misc_tech', 'tools_tech'])
            AS question,
        string_split(unnest([
            language_have_worked_with, database_have_worked_with, platform_have_worked_with,
            webframe_have_worked_with, misc_tech_have_worked_with, tools_tech_have_worked_with
        ]), ';') AS items
    FROM survey_responses
),
answers AS (
    SELECT row_id, survey_year, question, pay, generate_subscripts(items, 1) - 1 AS pos,
        lower(regexp_replace(
            unnest(items), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'
        )) AS token
    FROM cells
)
SELECT row_id, survey_year, question, pos::INTEGER AS pos, token, canonical AS skill,
    if(isfinite(pay), pay, NULL) AS salary_usd
FROM answers
LEFT JOIN skill_aliases ON alias = token
