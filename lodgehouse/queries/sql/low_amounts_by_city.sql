WITH ranked AS (
    SELECT booking_id, country, city, booking_amount,
        row_number() OVER (PARTITION BY country, city ORDER BY booking_amount) AS place,
        ceil(count(*) OVER (PARTITION BY country, city) / 20) AS k
    FROM placed_bookings WHERE booking_amount IS NOT NULL
)
SELECT booking_id, country, city, booking_amount,
    max(booking_amount) FILTER (place = k) OVER (PARTITION BY country, city) AS threshold
FROM ranked QUALIFY booking_amount < threshold
