-- The landed dictionary with the greatest path. Of a repeated alias the last name counts.
WITH newest AS (SELECT content FROM landed_files WHERE kind = 'aliases' ORDER BY path DESC LIMIT 1)
SELECT entry.key AS alias, arg_max(entry.value ->> '$', entry.id) AS canonical
FROM newest, json_each(content) AS entry
GROUP BY entry.key
