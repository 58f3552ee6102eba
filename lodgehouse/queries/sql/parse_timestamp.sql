SELECT r.booking_id, r.created_at, t.created_at AS created
FROM raw_bookings r POSITIONAL JOIN typed_bookings t
