-- The current row of each key, and the keyless row that each run added.
SELECT * EXCLUDE (run_no, stamp, is_new) FROM bookings_by_run
WHERE if(booking_id IS NULL, is_new, run_no = 3)
