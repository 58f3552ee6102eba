WITH cells AS (
    SELECT listing_id, ingested_at,
        unnest(['host_id', 'property_type', 'room_type', 'city', 'country',
            'accommodates', 'bedrooms', 'bathrooms', 'price_per_night']) AS column_name,
        unnest([host_id::VARCHAR, property_type, room_type, city, country]) AS text,
        unnest([NULL, NULL, NULL, NULL, NULL, accommodates, bedrooms, bathrooms, price_per_night])
            AS number
    FROM listing_versions
)
SELECT listing_id, ingested_at AS changed_at, column_name,
    lag(text) OVER w AS old_text, text AS new_text,
    lag(number) OVER w AS old_number, number AS new_number,
    column_name NOT IN ('host_id', 'property_type') AS tracked
FROM cells WINDOW w AS (PARTITION BY listing_id, column_name ORDER BY ingested_at)
QUALIFY row_number() OVER w > 1
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
