SELECT * FROM raw_bookings WHERE ingested_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
