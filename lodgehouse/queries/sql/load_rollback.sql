WITH dated AS (
    SELECT *, timezone('UTC', ingested_at)::DATE AS day FROM listing_versions
)
SELECT listing_id,
    CASE WHEN max(day) > DATE '2025-10-14' THEN 'unaffected'
        WHEN min(day) < DATE '2025-10-14' THEN 'restored' ELSE 'removed' END AS action,
    arg_max_null(price_per_night, ingested_at) AS price_before,
    arg_max_null(price_per_night, ingested_at) FILTER (day != DATE '2025-10-14') AS price_after,
    max(ingested_at) FILTER (day != DATE '2025-10-14') AS ingested_at
FROM dated GROUP BY listing_id HAVING bool_or(day = DATE '2025-10-14')
