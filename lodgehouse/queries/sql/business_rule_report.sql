SELECT *, if(failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'silver_bookings' AS table_name,
        unnest(['accepted_values', 'empty_stay', 'long_stay', 'free_stay', 'future_dated',
            'relationship']) AS test_name,
        unnest(['booking_status', 'nights_booked', 'nights_booked', 'booking_amount', 'created_at',
            'listing_id']) AS column_name,
        unnest([
            count(*) FILTER (booking_status NOT IN ('pending', 'confirmed', 'cancelled')),
            count(*) FILTER (nights_booked <= 0),
            count(*) FILTER (nights_booked >= 366),
            count(*) FILTER (booking_amount <= 0),
            count(*) FILTER (b.created_at > b.ingested_at),
            count(b.listing_id) - count(l.listing_id)]) AS failures
    FROM current_bookings b LEFT JOIN current_listings l ON b.listing_id = l.listing_id
    UNION ALL
    SELECT 'silver_listings', unnest(['free_night', 'relationship']),
        unnest(['price_per_night', 'host_id']),
        unnest([count(*) FILTER (price_per_night <= 0), count(l.host_id) - count(h.host_id)])
    FROM current_listings l LEFT JOIN current_hosts h ON l.host_id = h.host_id
    UNION ALL
    SELECT 'silver_hosts', 'odd_rate', 'response_rate', count(*)
    FROM current_hosts WHERE response_rate < 0 OR response_rate > 100)
