SELECT d.* FROM delivered_hosts d
SEMI JOIN ${silver_hosts} s
    ON d.host_id IS NOT DISTINCT FROM s.host_id AND d.ingested_at = s.ingested_at
