SELECT r.booking_id, r.booking_amount, t.booking_amount AS amount
FROM raw_bookings r POSITIONAL JOIN typed_bookings t
