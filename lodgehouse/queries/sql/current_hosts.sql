SELECT * FROM current_hosts
