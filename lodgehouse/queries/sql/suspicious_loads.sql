WITH measured AS (
    SELECT 'bookings' AS entity, ingested_at,
        unnest(['booking_amount', 'cleaning_fee', 'service_fee']) AS column_name,
        unnest([booking_amount, cleaning_fee, service_fee]) AS value
    FROM typed_bookings
    UNION ALL
    SELECT 'listings', ingested_at, unnest(['bedrooms', 'bathrooms', 'price_per_night']),
        unnest([bedrooms, bathrooms, price_per_night])
    FROM typed_listings
    UNION ALL
    SELECT 'hosts', ingested_at, 'response_rate', response_rate FROM typed_hosts
),
loads AS (
    SELECT entity, ingested_at, column_name, list(ln(value)) AS logs,
        flatten(list(logs) OVER (
            PARTITION BY entity, column_name ORDER BY ingested_at
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM measured WHERE value > 0 AND isfinite(value)
    GROUP BY entity, ingested_at, column_name
)
SELECT entity, ingested_at, column_name, len(logs) AS measured_rows,
    exp(list_avg(logs)) AS typical_value, exp(list_avg(earlier)) AS usual_value
FROM loads
WHERE abs(list_avg(logs) - list_avg(earlier))
    > greatest(ln(2), 4 * list_stddev_pop(earlier) * sqrt(1 / len(logs) + 1 / len(earlier)))
