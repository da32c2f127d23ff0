SELECT skill, job_offer_count, top_dept, top_dept_name, top_dept_population
FROM ${skill_summaries}
WHERE job_offer_count > 0
