-- Each list is cut at every comma. A piece that is just a legal suffix is joined to the one before
-- it, unless the piece after it was already joined by a suffix of higher precedence.
WITH RECURSIVE lists AS (
    SELECT dt, appid, role, names
    FROM silver_games UNPIVOT (names FOR role IN (developer, publisher))
), pieces AS (
    SELECT names, unnest(string_split(names, ',')) AS piece,
        generate_subscripts(string_split(names, ','), 1) AS n
    FROM (SELECT DISTINCT names FROM lists)
), trimmed AS (
    SELECT *, regexp_replace(piece, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+', '') AS tail,
        regexp_replace(tail, '[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '') AS word
    FROM pieces
), ranked AS (
    SELECT *,
        CASE
            WHEN n = 1 THEN NULL
            WHEN word = 'co.' AND lead(word) OVER (PARTITION BY names ORDER BY n) IN ('ltd', 'ltd.')
                THEN 1
            WHEN word IN ('llc', 'llc.') THEN 2
            WHEN word IN ('inc', 'inc.') THEN 3
            WHEN word IN ('ltd', 'ltd.') THEN 4
            WHEN word IN ('l.l.c', 'l.l.c.') THEN 5
            WHEN word = 'co.' THEN 6
            WHEN word IN ('corp', 'corp.') THEN 7
        END AS precedence
    FROM trimmed
), joined AS (
    SELECT names, max(n) + 1 AS n, NULL::INT AS joined_by FROM ranked GROUP BY names
    UNION ALL
    SELECT r.names, r.n, CASE WHEN j.joined_by < r.precedence THEN NULL ELSE r.precedence END
    FROM joined AS j JOIN ranked AS r ON r.names = j.names AND r.n = j.n - 1
), parts AS (
    SELECT names, n, CASE WHEN joined_by IS NULL THEN piece ELSE ', ' || tail END AS text,
        count(*) FILTER (joined_by IS NULL) OVER (PARTITION BY names ORDER BY n) AS part
    FROM ranked JOIN joined USING (names, n)
), companies AS (
    SELECT names, part, regexp_replace(
        replace(string_agg(text, '' ORDER BY n), chr(0), ', '),
        '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'
    ) AS company
    FROM parts GROUP BY names, part
), numbered AS (
    SELECT names, (row_number() OVER (PARTITION BY names ORDER BY part) - 1)::INT AS position,
        company
    FROM companies WHERE company <> ''
)
SELECT dt, appid, role, position, company FROM lists JOIN numbered USING (names)
