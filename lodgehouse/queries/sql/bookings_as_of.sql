SELECT booking_id, b.listing_id, b.created_at, city, price_per_night, l.host_id,
    l.valid_from AS listing_valid_from, is_superhost, response_rate,
    h.valid_from AS host_valid_from
FROM current_bookings b
ASOF LEFT JOIN listing_versions l ON l.listing_id = b.listing_id AND b.created_at >= l.valid_from
ASOF LEFT JOIN host_versions h ON h.host_id = l.host_id AND b.created_at >= h.valid_from
