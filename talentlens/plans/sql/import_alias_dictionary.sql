SELECT alias, used.canonical AS old_canonical, edition.canonical AS new_canonical,
    CASE
        WHEN old_canonical IS NULL THEN 'added'
        WHEN new_canonical IS NULL THEN 'removed'
        WHEN old_canonical <> new_canonical THEN 'changed'
        ELSE 'same'
    END AS change
FROM skill_aliases AS used
FULL JOIN ${newest_dictionary} AS edition USING (alias)
