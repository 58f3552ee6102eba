SELECT r.entity, run_no,
    coalesce(max(ingested_at) FILTER (ingested_at < since), TIMESTAMPTZ '1900-01-01 00:00:00+00')
        AS mark_before,
    count(*) FILTER (ingested_at >= since) AS rows_read,
    count(DISTINCT key_value) - count(DISTINCT key_value) FILTER (ingested_at < since)
        AS keys_inserted,
    count(DISTINCT key_value) FILTER (ingested_at >= since) - keys_inserted AS keys_updated,
    coalesce(max(ingested_at), mark_before) AS mark_after
FROM (SELECT *, unnest(['bookings', 'listings', 'hosts']) AS entity FROM runs) r
LEFT JOIN deliveries d ON d.entity = r.entity AND ingested_at < until
GROUP BY r.entity, run_no
