SELECT host_id, host_name, replace(host_name, ' ', '_') AS clean_name FROM typed_hosts
