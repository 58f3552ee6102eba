WITH rescued AS (
    SELECT 'bookings' AS entity, _rescued_data, ingested_at, source_file FROM raw_bookings
    UNION ALL SELECT 'listings', _rescued_data, ingested_at, source_file FROM raw_listings
    UNION ALL SELECT 'hosts', _rescued_data, ingested_at, source_file FROM raw_hosts
)
SELECT entity, field_name, count(*) AS rescued_rows, count(DISTINCT source_file) AS files,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(json_keys(if(json_valid(_rescued_data), _rescued_data, NULL))))
        AS field_name
    FROM rescued)
WHERE field_name != '_file_path' GROUP BY ALL
