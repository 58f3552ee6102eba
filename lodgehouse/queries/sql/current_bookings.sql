SELECT * FROM current_bookings
