SELECT external_id, published_at,
    (SELECT count(*) FROM job_offer_skills WHERE job_offer_id = id) AS link_count
FROM job_offers
WHERE published_at IS NULL OR published_at >= TIMESTAMP '2025-06-30 12:00:00'
