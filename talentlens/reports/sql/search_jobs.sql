WITH asking AS (SELECT id FROM ${offer_skills} WHERE lower(skill) LIKE 'qrx%'),
found AS (
    SELECT 'all' AS request, * FROM job_offers
    UNION ALL SELECT 'skill', * FROM job_offers WHERE id IN (FROM asking)
    UNION ALL SELECT 'dept', * FROM job_offers WHERE dept_code = '75'
    UNION ALL SELECT 'both', * FROM job_offers WHERE id IN (FROM asking) AND dept_code = '75'
)
SELECT request, (row_number() OVER newest_first)::INTEGER AS rank,
    * EXCLUDE (request, id, created_at)
FROM found
WINDOW newest_first AS (PARTITION BY request ORDER BY published_at DESC NULLS LAST, external_id)
QUALIFY rank <= 50
