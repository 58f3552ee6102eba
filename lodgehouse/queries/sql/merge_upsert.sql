WITH target AS (FROM bookings_by_run WHERE run_no = 2),
batch AS (FROM bookings_by_run WHERE run_no = 3 AND is_new)
SELECT * EXCLUDE (total_amount, run_no, stamp, is_new) FROM (
    SELECT target.*, 'kept' AS action FROM target ANTI JOIN batch USING (booking_id)
    UNION ALL
    SELECT batch.*, 'updated' FROM batch SEMI JOIN target USING (booking_id)
    UNION ALL
    SELECT batch.*, 'inserted' FROM batch ANTI JOIN target USING (booking_id))
