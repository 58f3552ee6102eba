SELECT listing_id, ingested_at, lag(ingested_at) OVER w AS previous_ingested_at,
    lag(price_per_night) OVER w AS previous_price, price_per_night,
    price_per_night / previous_price AS ratio
FROM listing_versions WHERE price_per_night > 0
WINDOW w AS (PARTITION BY listing_id ORDER BY ingested_at)
QUALIFY price_per_night >= 2 * previous_price OR 2 * price_per_night <= previous_price
