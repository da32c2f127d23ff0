WITH panels AS (SELECT survey_year, count(*) AS panel FROM survey_responses GROUP BY survey_year),
shares AS (
    SELECT skill, survey_year, count(*) AS mentions, count(DISTINCT row_id) AS respondents,
        respondents / panel AS share
    FROM ${survey_skill_mentions}
    JOIN panels USING (survey_year)
    WHERE skill IS NOT NULL
    GROUP BY skill, survey_year, panel
)
SELECT own.*, earlier.share AS previous_share,
    (rank() OVER (PARTITION BY own.survey_year ORDER BY own.respondents DESC))::INTEGER AS rank
FROM shares AS own
LEFT JOIN shares AS earlier
    ON earlier.skill = own.skill AND earlier.survey_year = own.survey_year - 1
