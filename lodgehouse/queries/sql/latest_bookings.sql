SELECT * EXCLUDE (total_amount) FROM current_bookings
