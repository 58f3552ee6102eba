WITH variants AS (
    SELECT * EXCLUDE (source_file), count(*) AS n FROM typed_listings
    WHERE listing_id IS NOT NULL GROUP BY ALL
)
SELECT listing_id, ingested_at, sum(n)::BIGINT AS delivered_rows, count(*) AS variants,
    latest AS latest_created_at, count(*) FILTER (created_at = latest) = 1 AS settled
FROM (SELECT *, max(created_at) OVER (PARTITION BY listing_id, ingested_at) AS latest FROM variants)
GROUP BY ALL HAVING count(*) > 1
