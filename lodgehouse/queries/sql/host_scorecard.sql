SELECT h.host_id, is_superhost, response_rate, count(DISTINCT l.listing_id) AS listings,
    count(cancelled) AS bookings, count(*) FILTER (cancelled) AS cancelled_bookings,
    coalesce(sum(earned), 0)::DOUBLE AS revenue, max(booking_date) AS last_booking_date
FROM current_hosts h
LEFT JOIN current_listings l ON l.host_id = h.host_id
LEFT JOIN placed_bookings b ON b.listing_id = l.listing_id
WHERE h.host_id IS NOT NULL GROUP BY ALL
