SELECT listing_id, price_per_night,
    if(price_per_night < 100, 'low', if(price_per_night < 200, 'medium', 'high'))
        AS price_per_night_tag
FROM typed_listings
