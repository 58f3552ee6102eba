SELECT r.booking_id, r.listing_id, r.booking_amount
FROM raw_bookings r POSITIONAL JOIN typed_bookings t
WHERE t.booking_amount < 200
