SELECT listing_id, change_seq, host_id, city, price_per_night, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to, lead(change_seq) OVER w AS end_seq,
    coalesce(lead(op) OVER w = 'delete', false) AS deleted
FROM (SELECT DISTINCT * FROM listing_changes)
WINDOW w AS (PARTITION BY listing_id ORDER BY change_seq)
QUALIFY op != 'delete'
