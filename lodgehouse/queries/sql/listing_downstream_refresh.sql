SELECT booking_id, b.listing_id, booking_status, city, price_per_night,
    l.ingested_at AS listing_ingested_at, h.host_id, response_rate
FROM bookings_by_run b
LEFT JOIN current_listings l ON l.listing_id = b.listing_id
LEFT JOIN hosts_by_run h ON h.host_id = l.host_id AND h.run_no = 2
WHERE b.run_no = 2
