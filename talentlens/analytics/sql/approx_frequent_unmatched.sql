SELECT token AS value, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total
FROM ${survey_skill_mentions}
WHERE skill IS NULL AND token NOT IN ('', 'na')
GROUP BY token
QUALIFY mentions * 200 >= total
