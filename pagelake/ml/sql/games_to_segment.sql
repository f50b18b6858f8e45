-- The result of game_segments without its segments.
SELECT appid, positive, negative, ccu, average_forever
FROM {{latest_games}}
WHERE positive >= 0 AND negative >= 0 AND ccu >= 0 AND average_forever >= 0
