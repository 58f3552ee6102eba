SELECT * EXCLUDE (total_amount) FROM ${silver_bookings}
