WITH month_ends AS (
    SELECT make_date(2025, m, 1) AS month_start,
        timezone('UTC', month_start + INTERVAL 1 MONTH) AS next_month
    FROM range(1, 13) months(m)
)
SELECT month_start, country, city, count(*) AS listings, sum(accommodates)::BIGINT AS capacity,
    avg(price_per_night) AS avg_price
FROM listing_versions
JOIN month_ends ON valid_from < next_month AND (valid_to IS NULL OR valid_to >= next_month)
GROUP BY ALL
