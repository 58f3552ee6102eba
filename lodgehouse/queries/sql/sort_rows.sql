SELECT rank() OVER (ORDER BY listing_id NULLS FIRST) AS sort_rank, * FROM raw_listings
