SELECT * EXCLUDE (fails) FROM raw_values WHERE fails
