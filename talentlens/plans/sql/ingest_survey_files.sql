WITH answered AS (
    SELECT path, survey_year, header, [nullif(nullif(cell, ''), 'NA') FOR cell IN cells] AS cells
    FROM ${survey_records}
    WHERE record_number > 1
),
paid AS (
    SELECT *, try_cast(cells[list_position(header, 'ConvertedCompYearly')] AS DOUBLE) AS pay
    FROM answered
)
SELECT path, survey_year,
    cells[list_position(header, 'ResponseId')] AS response_id,
    cells[list_position(header, 'Country')] AS country,
    cells[list_position(header, 'LanguageHaveWorkedWith')] AS language_have_worked_with,
    cells[list_position(header, 'DatabaseHaveWorkedWith')] AS database_have_worked_with,
    cells[list_position(header, 'PlatformHaveWorkedWith')] AS platform_have_worked_with,
    cells[list_position(header, 'WebframeHaveWorkedWith')] AS webframe_have_worked_with,
    cells[list_position(header, 'MiscTechHaveWorkedWith')] AS misc_tech_have_worked_with,
    cells[list_position(header, 'ToolsTechHaveWorkedWith')] AS tools_tech_have_worked_with,
    if(isfinite(pay), pay, NULL) AS salary_usd
FROM paid
