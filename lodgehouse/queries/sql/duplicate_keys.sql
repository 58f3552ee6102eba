SELECT entity, key_value, count(*) AS occurrences, count(DISTINCT ingested_at) AS loads
FROM deliveries GROUP BY ALL HAVING count(*) > 1
