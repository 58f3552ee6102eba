WITH states AS (
    SELECT *, lower(trim(booking_status, ' ')) IS DISTINCT FROM 'cancelled' AS stands,
        if(stands, coalesce(total_amount, 0), 0)::DECIMAL(28, 2) AS earned
    FROM bookings_by_run WHERE run_no > 1
)
SELECT date_trunc('month', booking_date)::DATE AS month_start,
    count(*) FILTER (stands AND run_no = 2) AS bookings_before,
    count(*) FILTER (stands AND run_no = 3) AS bookings_now,
    sum(if(run_no = 2, earned, 0))::DOUBLE AS revenue_before,
    sum(if(run_no = 3, earned, 0))::DOUBLE AS revenue_now,
    sum(if(run_no = 3, earned, -earned))::DOUBLE AS revenue_change
FROM states GROUP BY ALL
