SELECT 'raw_' || entity AS table_name, 'unique' AS test_name,
    rtrim(entity, 's') || '_id' AS column_name,
    count(key_value) AS failures, if(failures > 0, 'error', 'pass') AS status
FROM unnest(['bookings', 'listings', 'hosts']) e(entity) LEFT JOIN ${duplicate_keys} USING (entity)
GROUP BY entity
