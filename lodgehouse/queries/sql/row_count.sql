SELECT 'raw_listings' AS table_name, count(*) AS total_rows FROM raw_listings
