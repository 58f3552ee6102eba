WITH sizes AS (
    SELECT entity, count(ingested_at) AS delivered,
        count(DISTINCT key_value) + (count(ingested_at) > count(key_value))::INT AS keys
    FROM unnest(['bookings', 'listings', 'hosts']) e(entity) LEFT JOIN deliveries USING (entity)
    GROUP BY entity
)
SELECT entity AS table_name, delivered AS total_rows FROM sizes
UNION ALL
SELECT unnest(['stg_' || entity, 'silver_' || entity]
    || if(entity = 'bookings', ['fct_bookings', 'obt'], [])), keys
FROM sizes
