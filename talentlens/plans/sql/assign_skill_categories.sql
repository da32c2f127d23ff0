WITH scripts AS (
    SELECT path, regexp_extract_all(content, $$(?m)^UPDATE(?:'[^']*'|[^';])*$$) AS statements
    FROM landed_files
    WHERE kind = 'categories'
),
statements AS (
    SELECT path, generate_subscripts(statements, 1) AS number, unnest(statements) AS statement
    FROM scripts
),
-- A statement's first string is the category, and the others are the names.
rules AS (
    SELECT path, number, [
        replace(quoted[2:-2], $$''$$, $$'$$)
        FOR quoted IN regexp_extract_all(statement, $$'(?:[^']|'')*'$$)
    ] AS strings
    FROM statements
)
SELECT name, category AS old_category, coalesce(strings[1], category) AS category
FROM skills
LEFT JOIN rules ON list_contains(strings[2:], name)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY path DESC, number DESC) = 1
