WITH alike AS (SELECT * EXCLUDE (row_id), list(row_id) AS ids FROM survey_responses GROUP BY ALL)
SELECT unnest(list_sort(ids)[2:]) AS row_id, survey_year, list_min(ids) AS first_row_id FROM alike
