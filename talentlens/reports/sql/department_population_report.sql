SELECT dep, nom, population,
    (row_number() OVER (ORDER BY population DESC NULLS FIRST, dep))::INTEGER AS rank,
    rank <= 10 AS top_ten,
    count(*) OVER () AS total,
    (sum(population) OVER ())::BIGINT AS total_population,
    round_even(nullif(avg(population) OVER (), 0), 0)::BIGINT AS avg_population,
    max(population) OVER () AS max_population,
    min(population) OVER () AS min_population
FROM departments
