WITH old AS (
    SELECT booking_id, b.listing_id, city, property_type, booking_date, total_amount,
        booking_status, b.created_at, b.ingested_at
    FROM bookings_by_run b LEFT JOIN listings_by_run l USING (listing_id, run_no)
    WHERE run_no = 2 AND booking_id IS NOT NULL
)
SELECT *, if(booking_id IN (SELECT booking_id FROM old), 'updated', 'inserted') AS action
FROM (FROM ${fact_bookings} WHERE booking_id IS NOT NULL EXCEPT FROM old)
