SELECT CASE grouping(country, city, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'city'
        WHEN 3 THEN 'country' ELSE 'total' END AS grain,
    country, city, month_start, count(*) AS bookings,
    count(*) FILTER (cancelled) AS cancelled_bookings, coalesce(sum(earned), 0)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month_start FROM placed_bookings)
GROUP BY ROLLUP (country, city, month_start)
