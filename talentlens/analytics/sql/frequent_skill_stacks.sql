WITH RECURSIVE asked AS (
    SELECT *, count(DISTINCT job_offer_id) OVER () AS all_offers FROM ${asked_skills}
),
stacks AS (
    SELECT job_offer_id, all_offers, [skill] AS members FROM asked
    UNION ALL
    SELECT job_offer_id, all_offers, list_append(members, skill)
    FROM stacks
    JOIN asked USING (job_offer_id, all_offers)
    WHERE skill > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, skill) >= greatest(5, all_offers / 500)
)
SELECT array_to_string(members, ';') AS stack, len(members)::INTEGER AS size,
    count(*) AS offer_count, count(*) / all_offers AS support
FROM stacks
WHERE len(members) > 1
GROUP BY members, all_offers
