-- The result of owner_band_classifier without its predictions.
SELECT appid, appid % 5 = 0 AS held_out,
    CASE WHEN regexp_full_match(owners, '[0-9,]+ \.\. [0-9,]+') THEN owners END AS actual_band
FROM {{latest_games}}
