WITH entries AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN x END FOR x IN literals] AS integers
    FROM {{page_entries}}
)
SELECT dt, source_file, ingestion_timestamp, position, entry_key,
    try_cast(integers[list_position(fields, 'appid')] AS BIGINT) AS appid,
    texts[list_position(fields, 'name')] AS name,
    texts[list_position(fields, 'developer')] AS developer,
    texts[list_position(fields, 'publisher')] AS publisher,
    texts[list_position(fields, 'score_rank')] AS score_rank,
    try_cast(integers[list_position(fields, 'positive')] AS INT) AS positive,
    try_cast(integers[list_position(fields, 'negative')] AS INT) AS negative,
    try_cast(integers[list_position(fields, 'userscore')] AS INT) AS userscore,
    texts[list_position(fields, 'owners')] AS owners,
    try_cast(integers[list_position(fields, 'average_forever')] AS INT) AS average_forever,
    try_cast(integers[list_position(fields, 'average_2weeks')] AS INT) AS average_2weeks,
    try_cast(integers[list_position(fields, 'median_forever')] AS INT) AS median_forever,
    try_cast(integers[list_position(fields, 'median_2weeks')] AS INT) AS median_2weeks,
    try_cast(integers[list_position(fields, 'ccu')] AS INT) AS ccu,
    texts[list_position(fields, 'price')] AS price,
    texts[list_position(fields, 'initialprice')] AS initialprice,
    texts[list_position(fields, 'discount')] AS discount,
    run_id, page
FROM entries
