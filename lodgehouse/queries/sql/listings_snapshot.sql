SELECT * EXCLUDE (run_no, stamp, is_new, tracked), stamp AS valid_from,
    lead(stamp) OVER (PARTITION BY listing_id ORDER BY stamp) AS valid_to
FROM (
    SELECT *, (price_per_night, room_type, bedrooms, bathrooms, accommodates, city, country)
        AS tracked
    FROM listings_by_run WHERE listing_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY listing_id ORDER BY stamp))
