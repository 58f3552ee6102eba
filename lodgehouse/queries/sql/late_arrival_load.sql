WITH numbered AS (
    FROM typed_bookings JOIN runs ON ingested_at >= since AND ingested_at < until
),
judged AS (
    SELECT run_no, booking_id, created_at, ingested_at,
        coalesce((SELECT max(created_at) FROM numbered e WHERE e.run_no < n.run_no),
            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS created_mark,
        if(EXISTS (FROM numbered e WHERE e.run_no < n.run_no AND e.booking_id = n.booking_id),
            'known_key', 'new_key') AS reason
    FROM numbered n WHERE run_no > 1
)
FROM judged WHERE created_at IS NULL OR created_at <= created_mark
