SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    CASE WHEN data_type = 'VARCHAR' THEN 'string'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
    column_name IN ('_rescued_data', 'ingested_at', 'source_file') AS is_audit
FROM information_schema.columns
WHERE table_name IN ('raw_bookings', 'raw_listings', 'raw_hosts')
