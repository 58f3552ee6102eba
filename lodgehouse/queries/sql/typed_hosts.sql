SELECT * FROM typed_hosts
