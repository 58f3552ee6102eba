SELECT listing_id, max(change_seq) AS last_seq,
    last(change_seq ORDER BY published_at, change_seq) AS arrival_seq,
    last(change_seq ORDER BY updated_at, published_at, change_seq) AS update_time_seq,
    arg_max(op, change_seq) = 'delete' AND last(op ORDER BY published_at, change_seq) != 'delete'
        AS revived
FROM listing_changes
GROUP BY listing_id
HAVING last_seq != arrival_seq OR last_seq != update_time_seq
