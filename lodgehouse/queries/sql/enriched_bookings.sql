SELECT booking_id, b.listing_id, b.ingested_at,
    round(nights_booked * booking_amount, 2) AS total_amount, city, property_type, h.host_id,
    is_superhost
FROM typed_bookings b
LEFT JOIN current_listings l ON l.listing_id = b.listing_id
LEFT JOIN current_hosts h ON h.host_id = l.host_id
