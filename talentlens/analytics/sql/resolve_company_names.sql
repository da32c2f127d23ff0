WITH RECURSIVE counted AS (
    SELECT company, count(*) AS offers, regexp_extract_all(lower(company), '[\p{L}\p{N}]+') AS runs
    FROM job_offers
    WHERE company IS NOT NULL
    GROUP BY company
),
spellings AS (
    SELECT company, offers,
        array_to_string(if(runs[-1] IN ('sas', 'sarl'), runs[:-2], runs), '') AS letters
    FROM counted
),
ties AS (
    SELECT a.company, b.company AS other
    FROM spellings AS a
    JOIN spellings AS b ON (a.letters = b.letters AND a.letters <> '') OR (
        least(length(a.letters), length(b.letters)) >= 8
        -- levenshtein counts bytes, so it only narrows down the pairs for the test that follows.
        AND levenshtein(a.letters, b.letters) <= 4
    )
    WHERE a.letters = b.letters OR list_bool_or([
        left(a.letters, place - 1) = left(b.letters, place - 1) AND (
            a.letters[place + 1:] IN (b.letters[place:], b.letters[place + 1:])
            OR a.letters[place:] = b.letters[place + 1:]
        )
        FOR place IN generate_series(1, length(a.letters) + 1)
    ])
),
reached AS (
    SELECT company, company AS other FROM spellings
    UNION
    SELECT reached.company, ties.other FROM reached JOIN ties ON ties.company = reached.other
)
SELECT reached.company, first(other ORDER BY offers DESC, other) AS employer,
    count(*) AS spelling_count, sum(offers)::BIGINT AS offer_count
FROM reached
JOIN spellings ON spellings.company = other
GROUP BY reached.company
