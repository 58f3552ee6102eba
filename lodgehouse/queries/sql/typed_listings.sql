SELECT * FROM typed_listings
