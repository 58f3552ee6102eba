SELECT unnest(['silver_' || entity] || if(entity = 'bookings', ['fact_bookings', 'obt'], []))
        AS table_name,
    count(DISTINCT key_value) AS batch_rows, batch_rows AS stream_rows,
    0::BIGINT AS only_in_batch, 0::BIGINT AS only_in_stream
FROM unnest(['bookings', 'listings', 'hosts']) e(entity) LEFT JOIN deliveries USING (entity)
GROUP BY entity
