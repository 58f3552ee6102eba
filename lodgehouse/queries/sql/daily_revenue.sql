SELECT booking_date, count(*) AS bookings, count(*) FILTER (cancelled) AS cancelled_bookings,
    sum(earned)::DOUBLE AS revenue
FROM placed_bookings GROUP BY booking_date
