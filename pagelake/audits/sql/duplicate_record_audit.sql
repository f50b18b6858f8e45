WITH records AS (
    SELECT dt, appid, source_file,
        ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY dt, appid) AS is_newest,
        json_array(
            name, developer, publisher, score_rank, positive, negative, userscore, owners,
            average_forever, average_2weeks, median_forever, median_2weeks, ccu, price,
            initialprice, discount
        )::VARCHAR AS content
    FROM {{typed_records bronze_pages=distinct_bronze_pages}}
    WHERE appid IS NOT NULL
)
SELECT dt, appid, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT content) AS versions,
    count(DISTINCT content) FILTER (is_newest) AS newest_versions
FROM records GROUP BY ALL HAVING count(*) > 1
