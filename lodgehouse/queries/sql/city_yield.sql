WITH nights AS (
    SELECT s.listing_id, coalesce(booking_amount, 0)::DECIMAL(28, 2) AS rate,
        unnest(range(s.booking_date, checkout_date, INTERVAL 1 DAY)) AS night
    FROM stays s JOIN current_bookings USING (booking_id)
),
offered AS (
    SELECT listing_id, make_date(2025, month, 1) AS month_start, country, city
    FROM listing_versions, range(1, 13) months(month)
    WHERE valid_from < month_start + INTERVAL 1 MONTH
        AND coalesce(valid_to >= month_start + INTERVAL 1 MONTH, true)
)
SELECT month_start, country, city,
    count(DISTINCT o.listing_id) * day(last_day(month_start)) AS available_nights,
    count(night) AS booked_nights,
    count(DISTINCT (o.listing_id, night)) FILTER (night IS NOT NULL) AS occupied_nights,
    coalesce(sum(rate), 0)::DOUBLE AS revenue,
    revenue / nullif(booked_nights, 0) AS revenue_per_booked_night,
    revenue / available_nights AS revenue_per_available_night
FROM offered o
    LEFT JOIN nights n ON o.listing_id = n.listing_id AND month_start = date_trunc('month', night)
GROUP BY month_start, country, city
