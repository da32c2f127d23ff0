SELECT pattern, cards.*
FROM unnest(['velmora', 'qrx%', 'PLIZO', 'kyr_', 'ÉVERZO', 'velm']) AS requests (pattern)
JOIN ${list_skills} AS cards ON lower(name) LIKE lower(pattern)
QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY job_offer_count DESC, name) = 1
