WITH old_tags AS ${tag_offer_skills},
new_tags AS (WITH skill_aliases AS ${newest_dictionary} FROM ${tag_offer_skills})
SELECT *, 'gained' AS change FROM (FROM new_tags EXCEPT FROM old_tags)
UNION ALL
SELECT *, 'lost' FROM (FROM old_tags EXCEPT FROM new_tags)
