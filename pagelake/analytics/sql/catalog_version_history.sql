WITH marked AS (
    SELECT *, json_array(game_title, developer, publisher, initialprice)::VARCHAR AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY appid ORDER BY day) AS opens
    FROM {{dated_games}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY appid ORDER BY day)::INT AS version
    FROM marked
)
SELECT appid, version, game_title, developer, publisher, initialprice, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY appid ORDER BY version) AS valid_to, count(*) AS days_seen
FROM numbered
GROUP BY appid, version, game_title, developer, publisher, initialprice
