SELECT table_name, expectation, passed AS passed_rows, total - passed AS failed_rows FROM (
    SELECT 'bronze_bookings', 'valid_booking_id', count(booking_id), count(*) FROM typed_bookings
    UNION ALL
    SELECT 'bronze_bookings', 'valid_listing_id', count(listing_id), count(*) FROM typed_bookings
    UNION ALL
    SELECT 'bronze_listings', 'valid_listing_id', count(listing_id), count(*) FROM typed_listings
    UNION ALL
    SELECT 'bronze_listings', 'valid_host_id', count(host_id), count(*) FROM typed_listings
    UNION ALL
    SELECT 'bronze_hosts', 'valid_host_id', count(host_id), count(*) FROM typed_hosts
    UNION ALL
    SELECT unnest(['fact_bookings', 'obt']), 'valid_booking_id', count(booking_id), count(*)
    FROM current_bookings
) AS counts(table_name, expectation, passed, total)
