SELECT price_per_night_tag, response_rate_tag, is_superhost, count(*) AS bookings,
    count(*) FILTER (lower(trim(booking_status, ' ')) = 'cancelled') / count(*)
        AS cancellation_rate,
    avg(nights_booked) AS avg_nights
FROM ${one_big_table} GROUP BY ALL
