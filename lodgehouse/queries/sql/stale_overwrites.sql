SELECT entity, key_value,
    first(created_at ORDER BY ingested_at DESC, created_at DESC) AS current_created_at,
    max(ingested_at) AS current_ingested_at, max(created_at) AS newest_created_at,
    first(ingested_at ORDER BY created_at DESC, ingested_at) AS newest_ingested_at
FROM deliveries WHERE key_value IS NOT NULL
GROUP BY ALL HAVING current_created_at < newest_created_at
