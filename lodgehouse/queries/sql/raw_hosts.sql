SELECT * FROM raw_hosts
