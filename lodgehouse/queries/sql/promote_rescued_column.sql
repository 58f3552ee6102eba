WITH rescued AS (
    SELECT trim(if(json_valid(_rescued_data), _rescued_data, NULL) ->> '$.minimum_nights', ' ')
        AS text
    FROM raw_listings
)
SELECT * EXCLUDE (text),
    if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS INT), NULL) AS minimum_nights
FROM typed_listings POSITIONAL JOIN rescued
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id
    ORDER BY ingested_at DESC, created_at DESC, source_file DESC, host_id DESC, property_type DESC,
        room_type DESC, city DESC, country DESC, accommodates DESC, bedrooms DESC, bathrooms DESC,
        price_per_night DESC, minimum_nights DESC)
