WITH worded AS (
    SELECT *, regexp_extract_all(lower(company), '[^,\pZ\x09-\x0d\x85]+') AS words
    FROM {{games_per_company}}
), keyed AS (
    SELECT company, games, coalesce(array_to_string(words[:coalesce(list_max([
        n FOR n IN range(1, len(words) + 1)
        IF replace(words[n], '.', '') NOT IN ('llc', 'inc', 'ltd', 'co', 'corp')
    ]), 1)], ' '), '') AS match_key
    FROM worded
)
SELECT *,
    first_value(company) OVER (PARTITION BY match_key ORDER BY games DESC, company)
        AS preferred_name,
    count(*) OVER (PARTITION BY match_key) AS spellings
FROM keyed
