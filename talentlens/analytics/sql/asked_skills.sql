-- The existing skills of every offer id in the link table.
SELECT DISTINCT job_offer_id, name AS skill FROM job_offer_skills JOIN skills ON id = skill_id
