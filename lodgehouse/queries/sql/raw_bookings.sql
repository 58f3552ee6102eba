SELECT * FROM raw_bookings
