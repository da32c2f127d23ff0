WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id,
       count(*) AS n_lines,
       count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE dropped IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
