SELECT 'raw_' || entity AS table_name, 'not_null' AS test_name,
    rtrim(entity, 's') || '_id' AS column_name,
    count(ingested_at) - count(key_value) AS failures, if(failures > 0, 'error', 'pass') AS status
FROM unnest(['bookings', 'listings', 'hosts']) e(entity) LEFT JOIN deliveries USING (entity)
GROUP BY entity
