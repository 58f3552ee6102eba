SELECT *, if(listing_arrived_at IS NULL, 'waiting', 'released') AS state
FROM (
    SELECT booking_id, listing_id, min(ingested_at) AS booking_arrived_at FROM typed_bookings
    WHERE booking_id IS NOT NULL AND listing_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT listing_id, min(ingested_at) AS listing_arrived_at FROM typed_listings GROUP BY ALL
) USING (listing_id)
WHERE listing_arrived_at IS NULL OR listing_arrived_at > booking_arrived_at
