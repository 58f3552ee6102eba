SELECT * EXCLUDE (price_per_night_tag) FROM ${silver_listings}
