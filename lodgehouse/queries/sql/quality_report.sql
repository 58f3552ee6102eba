SELECT table_name, test_name,
    CASE WHEN table_name LIKE '%hosts' THEN 'host_id'
        WHEN table_name LIKE '%listings' THEN 'listing_id' ELSE 'booking_id' END AS column_name,
    if(test_name = 'not_null', null_key_rows, 0) AS failures,
    if(failures > 0, 'error', 'pass') AS status
FROM (SELECT *, unnest(['not_null', 'unique']) AS test_name FROM ${batch_warehouse_run})
WHERE run_no = 3 AND table_name NOT LIKE '%snapshot'
UNION ALL
SELECT 'raw_bookings', 'low_amount', 'booking_amount', count(*), if(count(*) > 0, 'warn', 'pass')
FROM ${low_amount_warning}
