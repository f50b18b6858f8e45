WITH banded AS (
    SELECT *,
        regexp_extract(replace(owners, ',', ''), '^(\d{1,18}) \.\. (\d{1,18})$', ['low', 'high'])
            AS band,
        try_cast(regexp_extract(discount, '^\d{1,18}$') AS BIGINT) AS percent_off
    FROM silver_games
)
SELECT dt, appid,
    try_cast(regexp_extract(price, '^\d{1,18}$') AS BIGINT) AS price_cents,
    try_cast(regexp_extract(initialprice, '^\d{1,18}$') AS BIGINT) AS initial_cents,
    CASE WHEN percent_off <= 100 THEN percent_off END::INT AS discount_pct,
    try_cast(band.low AS BIGINT) AS owners_low,
    try_cast(band.high AS BIGINT) AS owners_high,
    CASE WHEN positive >= 0 AND negative >= 0 THEN positive::BIGINT + negative END AS reviews,
    positive / nullif(reviews, 0) AS positive_share,
    concat_ws(',',
        CASE WHEN owners IS NOT NULL AND owners_low IS NULL THEN 'owners' END,
        CASE WHEN price IS NOT NULL AND price_cents IS NULL THEN 'price' END,
        CASE WHEN initialprice IS NOT NULL AND initial_cents IS NULL THEN 'initialprice' END,
        CASE WHEN discount IS NOT NULL AND discount_pct IS NULL THEN 'discount' END
    ) AS bad_fields
FROM banded
