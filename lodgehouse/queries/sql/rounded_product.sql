SELECT booking_id, nights_booked, booking_amount,
    round(nights_booked * booking_amount, 2) AS total_amount
FROM typed_bookings
