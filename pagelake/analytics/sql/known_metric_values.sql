-- All the values that approx_metric_quantiles picks its estimates from.
SELECT dt, metric, list(value) AS known_values
FROM (UNPIVOT silver_games ON ccu, positive, negative, average_forever INTO NAME metric VALUE value)
WHERE value >= 0 AND dt IS NOT NULL
GROUP BY ALL
