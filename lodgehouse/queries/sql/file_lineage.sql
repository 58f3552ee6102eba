WITH current_sides AS (
    SELECT 'bookings' AS entity, source_file FROM current_bookings
    UNION ALL SELECT 'listings', source_file FROM current_listings
    UNION ALL SELECT 'hosts', source_file FROM current_hosts
),
wide_sides AS (
    SELECT unnest(['bookings', 'listings', 'hosts']) AS entity,
        unnest([booking_source_file, listing_source_file, host_source_file]) AS source_file
    FROM ${one_big_table}
)
SELECT entity, source_file, raw_rows, last_ingested_at,
    coalesce(c.n, 0) AS current_rows, coalesce(w.n, 0) AS wide_rows
FROM (
    SELECT entity, source_file, count(*) AS raw_rows, max(ingested_at) AS last_ingested_at
    FROM deliveries GROUP BY ALL
)
LEFT JOIN (SELECT *, count(*) AS n FROM current_sides GROUP BY ALL) c USING (entity, source_file)
LEFT JOIN (SELECT *, count(*) AS n FROM wide_sides GROUP BY ALL) w USING (entity, source_file)
