SELECT entity, ingested_at, count(*) AS total_rows, count(DISTINCT source_file) AS files,
    count(DISTINCT source_file) FILTER (ingested_at > file_first) AS replayed_files,
    count(DISTINCT key_value) FILTER (ingested_at = key_first) AS new_keys,
    count(*) - count(key_value) AS null_key_rows,
    lag(ingested_at) OVER (PARTITION BY entity ORDER BY ingested_at) AS previous_ingested_at
FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY entity, source_file) AS file_first,
        min(ingested_at) OVER (PARTITION BY entity, key_value) AS key_first
    FROM deliveries)
GROUP BY entity, ingested_at
