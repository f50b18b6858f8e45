-- The true numbers that approx_distinct_counts estimates.
SELECT grain, period, column_name, count(DISTINCT value) AS distinct_values
FROM {{dated_games}},
    LATERAL (
        VALUES ('day', dt), ('week', date_trunc('week', dt::DATE)::DATE::VARCHAR), ('all', 'all')
    ) AS periods(grain, period),
    LATERAL (
        VALUES ('appid', appid::VARCHAR), ('game_title', game_title), ('developer', developer),
            ('publisher', publisher)
    ) AS cells(column_name, value)
GROUP BY ALL
