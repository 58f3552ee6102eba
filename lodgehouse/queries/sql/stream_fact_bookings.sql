SELECT * EXCLUDE (booking_created_at) FROM ${fact_bookings}
