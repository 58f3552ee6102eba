SELECT 'booking_listing' AS relationship, listing_id AS missing_id, count(*) AS child_rows,
    min(ingested_at) AS oldest_ingested_at
FROM current_bookings ANTI JOIN current_listings USING (listing_id)
WHERE listing_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'listing_host', host_id, count(*), min(ingested_at)
FROM current_listings ANTI JOIN current_hosts USING (host_id)
WHERE host_id IS NOT NULL GROUP BY ALL
