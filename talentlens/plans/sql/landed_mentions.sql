-- Every answer in the landed survey files that names a skill.
WITH survey_responses AS (
    SELECT row_number() OVER () AS row_id, *, salary_usd::VARCHAR AS converted_comp_yearly
    FROM ${ingest_survey_files}
    WHERE path IN (SELECT path FROM chosen_files)
)
SELECT * FROM ${survey_skill_mentions} WHERE skill IS NOT NULL
