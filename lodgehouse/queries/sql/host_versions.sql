SELECT * FROM host_versions
