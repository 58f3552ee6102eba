SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms,
    bedrooms, price_per_night, created_at, updated_at, change_seq
FROM (SELECT DISTINCT * FROM listing_changes)
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY listing_id) AND op != 'delete'
