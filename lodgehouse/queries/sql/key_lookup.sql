SELECT * FROM (
    SELECT 'raw_listings' AS table_name, listing_id, NULL::VARCHAR AS booking_id, city, ingested_at
    FROM typed_listings
    UNION ALL
    SELECT unnest(['stg_listings', 'silver_listings']), listing_id, NULL, city, ingested_at
    FROM current_listings
    UNION ALL
    SELECT unnest(['fact_bookings', 'obt']), listing_id, booking_id, city, ingested_at
    FROM placed_bookings)
WHERE listing_id IN (1, 501)
