WITH instants AS (
    SELECT listing_id, host_id, price_per_night, valid_from AS instant FROM listing_versions
    UNION
    SELECT listing_id, l.host_id, price_per_night, h.valid_from
    FROM listing_versions l JOIN host_versions h ON h.host_id = l.host_id
        AND h.valid_from > l.valid_from AND h.valid_from < coalesce(l.valid_to, 'infinity')
),
changes AS (
    SELECT i.*, is_superhost, (i.host_id, price_per_night, is_superhost) AS state
    FROM instants i
    ASOF LEFT JOIN host_versions h ON h.host_id = i.host_id AND instant >= h.valid_from
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY instant)
)
SELECT listing_id, instant AS valid_from,
    lead(instant) OVER (PARTITION BY listing_id ORDER BY instant) AS valid_to,
    host_id, price_per_night, is_superhost
FROM changes
