SELECT * EXCLUDE (listing_source_file, host_ingested_at, host_source_file) FROM ${one_big_table}
