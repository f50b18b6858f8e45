WITH carried AS (
    SELECT dt, fields, literals, unnest(list_distinct(fields)) AS field
    FROM {{page_entries bronze_pages=distinct_bronze_pages}}
), last_values AS (SELECT dt, field, literals[list_position(fields, field)] AS literal FROM carried)
SELECT dt, field,
    CASE
        WHEN coalesce(literal, 'null') = 'null' THEN 'null'
        WHEN literal[1] = '"' THEN 'string'
        WHEN literal[1] = '[' THEN 'array'
        WHEN literal[1] = '{' THEN 'object'
        WHEN literal IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match(literal, '-?[0-9]+') THEN 'integer'
        ELSE 'decimal'
    END AS json_type,
    count(*) AS records,
    field IN (
        'appid', 'name', 'developer', 'publisher', 'score_rank', 'positive', 'negative',
        'userscore', 'owners', 'average_forever', 'average_2weeks', 'median_forever',
        'median_2weeks', 'ccu', 'price', 'initialprice', 'discount'
    ) AS in_schema
FROM last_values
GROUP BY ALL
