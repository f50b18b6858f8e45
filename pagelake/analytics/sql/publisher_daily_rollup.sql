WITH games AS (
    SELECT *, sum(greatest(ccu, 0)) OVER (PARTITION BY dt) AS all_players FROM {{dated_games}}
)
SELECT dt, company, count(*) AS games, sum(greatest(ccu, 0))::BIGINT AS players,
    sum(greatest(positive, 0))::BIGINT AS positive, sum(greatest(negative, 0))::BIGINT AS negative,
    players / nullif(all_players, 0) AS player_share
FROM games JOIN {{dated_credits}} USING (dt, appid)
WHERE role = 'publisher'
GROUP BY dt, company, all_players
