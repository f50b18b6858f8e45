SELECT appid, lower(name) AS game_title, lower(developer) AS developer,
    lower(publisher) AS publisher, score_rank, positive, negative, userscore, owners,
    average_forever, average_2weeks, median_forever, median_2weeks, ccu, price, initialprice,
    discount, run_id, ingestion_timestamp, dt
FROM {{typed_records}}
QUALIFY row_number() OVER (
    PARTITION BY dt, appid
    ORDER BY ingestion_timestamp DESC, page DESC, source_file DESC, position DESC
) = 1
