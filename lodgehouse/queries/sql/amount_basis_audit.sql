SELECT CASE
        WHEN (price_per_night > 0 AND booking_amount > 0 AND nights_booked > 0) IS NOT TRUE
            THEN 'unknown'
        WHEN nights_booked = 1 THEN 'one_night'
        WHEN abs(booking_amount - price_per_night)
            < abs(booking_amount - nights_booked * price_per_night) THEN 'per_night'
        ELSE 'per_stay' END AS basis,
    count(*) AS bookings, coalesce(fsum(booking_amount), 0) AS amount_sum,
    coalesce(fsum(total_amount), 0) AS total_amount_sum
FROM placed_bookings GROUP BY ALL
