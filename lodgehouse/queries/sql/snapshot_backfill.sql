SELECT * EXCLUDE (valid_to, tracked),
    lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, (price_per_night, room_type, bedrooms, bathrooms, accommodates, city, country)
        AS tracked
    FROM listing_versions
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY listing_id ORDER BY valid_from))
