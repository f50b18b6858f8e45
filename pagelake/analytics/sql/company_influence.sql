WITH RECURSIVE links AS MATERIALIZED {{company_links}},
nodes AS (
    SELECT company, count(*) - 1 AS partners, count(*) OVER () AS n FROM links GROUP BY company
),
scores AS (
    SELECT 0 AS step, company, partners, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, company, partners, n,
        0.15 / n + 0.85 * (received + sum(unlinked) OVER () / n)
    FROM (
        SELECT step, n, l.partner AS company, count(*) - 1 AS partners,
            coalesce(sum(score / s.partners) FILTER (l.partner <> s.company), 0) AS received,
            coalesce(sum(score) FILTER (s.partners = 0), 0) AS unlinked
        FROM scores AS s JOIN links AS l ON l.company = s.company
        WHERE step < 10
        GROUP BY step, n, l.partner
    )
)
SELECT company, partners, score FROM scores WHERE step = 10
