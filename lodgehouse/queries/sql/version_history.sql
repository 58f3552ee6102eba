SELECT listing_id,
    (row_number() OVER (PARTITION BY listing_id ORDER BY valid_from))::INT AS version_no,
    city, price_per_night, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ${listings_snapshot} WHERE listing_id IN (1, 501)
