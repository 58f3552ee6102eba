WITH daily AS (
    SELECT country, city, booking_date, sum(earned) AS earned FROM placed_bookings
    WHERE NOT cancelled AND booking_date IS NOT NULL GROUP BY ALL
)
SELECT country, city, booking_date, earned::DOUBLE AS revenue,
    (sum(earned) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    (sum(earned) OVER (w RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d
FROM daily WINDOW w AS (PARTITION BY country, city ORDER BY booking_date)
