-- Each link between an existing offer and an existing skill, with the offer's columns.
SELECT skills.name AS skill, job_offers.*
FROM job_offer_skills
JOIN job_offers ON job_offers.id = job_offer_id
JOIN skills ON skills.id = skill_id
