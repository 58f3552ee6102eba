WITH host_rows AS (SELECT host_id, count(*) AS n FROM typed_hosts GROUP BY ALL),
matches AS (
    SELECT listing_id, count(*) AS listings, sum(coalesce(n, 1)) AS hosted
    FROM typed_listings LEFT JOIN host_rows USING (host_id) GROUP BY ALL
)
SELECT mart, inputs, booking_rows, coalesce(joined, 0)::BIGINT AS joined_rows,
    joined_rows != booking_rows AS fans_out
FROM (
    SELECT unnest(['fact_bookings', 'obt']), 'raw', count(*),
        unnest([sum(coalesce(listings, 1)), sum(coalesce(hosted, 1))])
    FROM typed_bookings LEFT JOIN matches USING (listing_id)
    UNION ALL
    SELECT unnest(['fact_bookings', 'obt']), 'current', count(*),
        unnest([(SELECT count(*) FROM ${fact_bookings}), (SELECT count(*) FROM ${one_big_table})])
    FROM current_bookings
) AS counts(mart, inputs, booking_rows, joined)
