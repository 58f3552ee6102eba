SELECT listing_id, valid_from, valid_to, run_no, city, price_per_night
FROM ${snapshot_backfill} JOIN runs ON valid_from >= since AND valid_to < until
