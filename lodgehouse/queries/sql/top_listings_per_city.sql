SELECT country, city,
    (row_number() OVER (PARTITION BY country, city ORDER BY sum(earned) DESC, listing_id))::INT
        AS city_rank,
    listing_id, count(*) AS bookings, sum(earned)::DOUBLE AS revenue
FROM placed_bookings SEMI JOIN current_listings USING (listing_id)
WHERE NOT cancelled GROUP BY country, city, listing_id
QUALIFY city_rank <= 10
