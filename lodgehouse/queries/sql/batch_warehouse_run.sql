WITH per_entity AS (
    SELECT r.run_no, r.entity, count(DISTINCT key_value) AS distinct_keys,
        count(DISTINCT d.run_no) FILTER (key_value IS NULL) AS null_key_rows
    FROM (SELECT run_no, unnest(['bookings', 'listings', 'hosts']) AS entity FROM runs) r
    LEFT JOIN (FROM deliveries JOIN runs ON ingested_at >= since AND ingested_at < until) d
        ON d.entity = r.entity AND d.run_no <= r.run_no
    GROUP BY ALL
),
snapshots AS (
    SELECT 'hosts_snapshot' AS name, host_id AS id, valid_from FROM ${hosts_snapshot}
    UNION ALL
    SELECT 'listings_snapshot', listing_id, valid_from FROM ${listings_snapshot}
)
SELECT run_no,
    unnest(['stg_' || entity, 'silver_' || entity]
        || if(entity = 'bookings', ['fact_bookings', 'obt'], [])) AS table_name,
    distinct_keys + null_key_rows AS total_rows, distinct_keys, null_key_rows
FROM per_entity
UNION ALL
SELECT run_no, table_name, count(id), count(DISTINCT id), 0
FROM (SELECT *, unnest(['hosts_snapshot', 'listings_snapshot']) AS table_name FROM runs)
LEFT JOIN snapshots ON name = table_name AND valid_from <= stamp
GROUP BY run_no, table_name
