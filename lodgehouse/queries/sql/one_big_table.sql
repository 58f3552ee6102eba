SELECT
    b.* RENAME (created_at AS booking_created_at, ingested_at AS booking_ingested_at,
        source_file AS booking_source_file),
    l.* EXCLUDE (listing_id, host_id) RENAME (created_at AS listing_created_at,
        ingested_at AS listing_ingested_at, source_file AS listing_source_file),
    h.* RENAME (created_at AS host_created_at, ingested_at AS host_ingested_at,
        source_file AS host_source_file)
FROM current_bookings b
LEFT JOIN current_listings l ON l.listing_id = b.listing_id
LEFT JOIN current_hosts h ON h.host_id = l.host_id
