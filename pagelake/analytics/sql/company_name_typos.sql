-- An edit leaves a name's first or last character alone, unless the name is tiny. The function
-- levenshtein counts bytes, so it only narrows the search before code points are compared.
WITH names AS {{games_per_company}},
near AS (
    SELECT a.company AS company_a, b.company AS company_b, a.games AS games_a, b.games AS games_b,
        greatest(length(a.company), length(b.company)) AS longer
    FROM names AS a JOIN names AS b ON a.company < b.company
    WHERE abs(length(a.company) - length(b.company)) <= 1
        AND (a.company[1] = b.company[1] OR a.company[-1] = b.company[-1] OR longer = 1)
        AND levenshtein(a.company, b.company) <= 4
)
SELECT company_a, company_b, games_a, games_b
FROM near
WHERE list_bool_or([
    left(company_a, n) = left(company_b, n)
        AND right(company_a, longer - n - 1) = right(company_b, longer - n - 1)
    FOR n IN range(longer)
])
