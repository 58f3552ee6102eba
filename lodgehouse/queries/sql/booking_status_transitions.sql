SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings,
    avg(micros) / 3.6e9 AS avg_hours
FROM (
    SELECT booking_id, lower(trim(booking_status, ' ')) AS to_status,
        lag(to_status) OVER w AS from_status,
        epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER w) AS micros
    FROM loaded_bookings WHERE booking_id IS NOT NULL AND booking_status IS NOT NULL
    WINDOW w AS (PARTITION BY booking_id ORDER BY ingested_at))
WHERE from_status != to_status GROUP BY ALL
