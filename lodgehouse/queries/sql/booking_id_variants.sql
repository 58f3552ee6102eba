SELECT lower(trim(booking_id, ' ')) AS plain_id, count(*) AS spellings,
    (sum(earned) - last(earned ORDER BY ingested_at, booking_id))::DOUBLE AS surplus_revenue
FROM placed_bookings
WHERE booking_id IS NOT NULL
GROUP BY plain_id
HAVING spellings > 1
