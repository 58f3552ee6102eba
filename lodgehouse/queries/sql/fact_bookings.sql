SELECT booking_id, b.listing_id, city, property_type, booking_date, total_amount, booking_status,
    b.created_at AS booking_created_at, b.ingested_at AS last_sync_time
FROM current_bookings b LEFT JOIN current_listings l USING (listing_id)
