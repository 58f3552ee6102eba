SELECT listing_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM typed_bookings WHERE listing_id IS NOT NULL GROUP BY listing_id
QUALIFY 100 * approx_rows >= total_rows
