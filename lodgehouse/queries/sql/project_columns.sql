SELECT booking_id, nights_booked, booking_amount FROM current_bookings
