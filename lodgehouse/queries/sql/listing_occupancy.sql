SELECT listing_id, date_trunc('month', night)::DATE AS month_start, count(*) AS booked_nights,
    count(DISTINCT night) AS occupied_nights,
    occupied_nights / max(day(last_day(night))) AS occupancy
FROM (SELECT listing_id, unnest(range(booking_date, checkout_date, INTERVAL 1 DAY)) AS night
    FROM stays)
GROUP BY 1, 2
