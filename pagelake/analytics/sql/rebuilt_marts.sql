-- The rows of refresh_marts, built from scratch and with the true numbers for its estimates.
SELECT 'current' AS mart, * EXCLUDE (day) FROM {{dated_games silver_games=silver_backfill}}
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY day DESC) = 1
UNION ALL BY NAME
SELECT 'facts' AS mart, * FROM {{typed_game_facts silver_games=silver_backfill}}
UNION ALL BY NAME
SELECT 'history' AS mart, * FROM {{catalog_version_history silver_games=silver_backfill}}
UNION ALL BY NAME
SELECT 'sketches' AS mart, * RENAME (distinct_values AS estimate)
FROM {{exact_distinct_counts silver_games=silver_backfill}}
