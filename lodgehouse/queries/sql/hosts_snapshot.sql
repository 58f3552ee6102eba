SELECT * EXCLUDE (run_no, stamp, is_new), stamp AS valid_from,
    lead(stamp) OVER (PARTITION BY host_id ORDER BY stamp) AS valid_to
FROM hosts_by_run h
WHERE host_id IS NOT NULL AND NOT EXISTS (
    FROM hosts_by_run p
    WHERE p.host_id = h.host_id AND p.run_no = h.run_no - 1
        AND (p.host_name, p.is_superhost, p.response_rate)
            IS NOT DISTINCT FROM (h.host_name, h.is_superhost, h.response_rate))
