SELECT coalesce(max(ingested_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark FROM raw_bookings
