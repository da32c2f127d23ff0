WITH repeated (subject, violations) AS (
    SELECT 'skills.name', count(name) - count(DISTINCT name) FROM skills
    UNION ALL
    SELECT 'job_offers.external_id', count(external_id) - count(DISTINCT external_id)
    FROM job_offers
    UNION ALL
    SELECT 'trainings.url', count(url) - count(DISTINCT url) FROM trainings
    UNION ALL
    SELECT 'departments.dep', count(dep) - count(DISTINCT dep) FROM departments
    UNION ALL
    SELECT 'survey_stats.skill_id+year', count(*) - count(DISTINCT (skill_id, year))
    FROM survey_stats
    UNION ALL
    SELECT 'job_offer_skills.job_offer_id+skill_id',
        count(*) - count(DISTINCT (job_offer_id, skill_id))
    FROM job_offer_skills
    UNION ALL
    SELECT 'training_skills.training_id+skill_id',
        count(*) - count(DISTINCT (training_id, skill_id))
    FROM training_skills
),
missing (subject, violations) AS (
    SELECT 'skills.name', count(*) - count(name) FROM skills
    UNION ALL SELECT 'survey_stats.year', count(*) - count(year) FROM survey_stats
    UNION ALL SELECT 'departments.nom', count(*) - count(nom) FROM departments
),
orphaned (subject, violations) AS (
    SELECT 'job_offer_skills.job_offer_id', count(*)
    FROM job_offer_skills ANTI JOIN job_offers ON id = job_offer_id
    UNION ALL
    SELECT 'job_offer_skills.skill_id', count(*)
    FROM job_offer_skills ANTI JOIN skills ON id = skill_id
    UNION ALL
    SELECT 'training_skills.training_id', count(*)
    FROM training_skills ANTI JOIN trainings ON id = training_id
    UNION ALL
    SELECT 'training_skills.skill_id', count(*)
    FROM training_skills ANTI JOIN skills ON id = skill_id
    UNION ALL
    SELECT 'survey_stats.skill_id', count(*)
    FROM survey_stats ANTI JOIN skills ON skills.id = skill_id
),
overlong (subject, violations) AS (
    SELECT 'departments.dep', count(*) FROM departments WHERE length(dep) > 10
    UNION ALL SELECT 'departments.nom', count(*) FROM departments WHERE length(nom) > 100
    UNION ALL SELECT 'skills.name', count(*) FROM skills WHERE length(name) > 100
    UNION ALL SELECT 'skills.category', count(*) FROM skills WHERE length(category) > 50
    UNION ALL SELECT 'job_offers.dept_code', count(*) FROM job_offers WHERE length(dept_code) > 10
    UNION ALL SELECT 'job_offers.source', count(*) FROM job_offers WHERE length(source) > 50
    UNION ALL SELECT 'job_offers.title', count(*) FROM job_offers WHERE length(title) > 255
    UNION ALL SELECT 'job_offers.company', count(*) FROM job_offers WHERE length(company) > 255
    UNION ALL SELECT 'job_offers.location', count(*) FROM job_offers WHERE length(location) > 255
    UNION ALL
    SELECT 'job_offers.external_id', count(*) FROM job_offers WHERE length(external_id) > 50
    UNION ALL
    SELECT 'job_offers.contract_type', count(*) FROM job_offers WHERE length(contract_type) > 50
    UNION ALL SELECT 'trainings.domain', count(*) FROM trainings WHERE length(domain) > 100
    UNION ALL SELECT 'trainings.level', count(*) FROM trainings WHERE length(level) > 100
    UNION ALL SELECT 'trainings.provider', count(*) FROM trainings WHERE length(provider) > 100
    UNION ALL SELECT 'trainings.title', count(*) FROM trainings WHERE length(title) > 255
    UNION ALL SELECT 'trainings.url', count(*) FROM trainings WHERE length(url) > 500
)
SELECT 'unique' AS rule, * FROM repeated
UNION ALL SELECT 'not_null', * FROM missing
UNION ALL SELECT 'foreign_key', * FROM orphaned
UNION ALL SELECT 'length', * FROM overlong
