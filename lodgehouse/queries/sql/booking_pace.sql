SELECT country, date_trunc('month', booking_date)::DATE AS month_start, days_ahead,
    count(*) FILTER (created_at::DATE + days_ahead <= booking_date) AS bookings,
    bookings / count(*) AS share
FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90]) AS days_ahead FROM placed_bookings)
WHERE NOT cancelled AND booking_date IS NOT NULL AND created_at IS NOT NULL
GROUP BY country, month_start, days_ahead
