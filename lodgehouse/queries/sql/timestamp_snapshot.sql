SELECT * EXCLUDE (run_no, stamp, is_new), ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY host_id ORDER BY ingested_at) AS valid_to
FROM hosts_by_run WHERE host_id IS NOT NULL AND is_new
