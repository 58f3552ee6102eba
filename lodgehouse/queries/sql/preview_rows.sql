SELECT * FROM ${latest_bookings} WHERE booking_id IS NOT NULL ORDER BY booking_id LIMIT 7
