WITH described AS (
    SELECT external_id, published_at, dept_code, [
        nullif(lower(regexp_replace(
            label, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'
        )), '')
        FOR label IN [company, title]
    ] AS vacancy
    FROM job_offers
),
compared AS (
    SELECT *, dept_code IS NOT NULL AND list_count(vacancy) = 2
        AND published_at <= lag(published_at) OVER alike + INTERVAL 720 HOUR AS continues
    FROM described
    WINDOW alike AS (PARTITION BY dept_code, vacancy ORDER BY published_at, external_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER alike AS chain_number
    FROM compared
    WINDOW alike AS (PARTITION BY dept_code, vacancy ORDER BY published_at, external_id)
)
SELECT external_id, first(external_id) OVER in_order AS first_external_id,
    row_number() OVER in_order - 1 AS repost_number,
    count(*) OVER (PARTITION BY dept_code, vacancy, chain_number) AS chain_size
FROM numbered
WINDOW in_order AS (
    PARTITION BY dept_code, vacancy, chain_number ORDER BY published_at, external_id
)
