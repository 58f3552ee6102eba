-- Common table expressions that every other statement in this folder may use.
-- The names in braces stand for text conversions; see lodgehouse.queries.statements.

typed_bookings AS (
    SELECT {bookings_fields}, ingested_at, source_file FROM raw_bookings
),
typed_listings AS (
    SELECT {listings_fields}, ingested_at, source_file FROM raw_listings
),
typed_hosts AS (
    SELECT {hosts_fields}, ingested_at, source_file FROM raw_hosts
),

-- The three scheduled runs. Each is the first to see the rows from "since" up to "until".
runs (run_no, stamp, since, until) AS (
    VALUES
        (1, TIMESTAMPTZ '2025-07-01 00:00:00+00', TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2025-07-01 00:00:00+00'),
        (2, TIMESTAMPTZ '2025-12-01 00:00:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00', TIMESTAMPTZ '2025-12-01 00:00:00+00'),
        (3, TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2025-12-01 00:00:00+00', TIMESTAMPTZ 'infinity')
),

-- The winning row of each key, null included, in each load, with the silver columns.
loaded_bookings AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee,
        service_fee, round(nights_booked * booking_amount, 2) AS total_amount, booking_status,
        created_at, ingested_at, source_file
    FROM typed_bookings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id, ingested_at
        ORDER BY created_at DESC, source_file DESC, listing_id DESC, booking_date DESC,
            nights_booked DESC, booking_amount DESC, cleaning_fee DESC, service_fee DESC,
            booking_status DESC)
),
loaded_listings AS (
    SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms,
        bedrooms, price_per_night,
        if(price_per_night < 100, 'low', if(price_per_night < 200, 'medium', 'high'))
            AS price_per_night_tag,
        created_at, ingested_at, source_file
    FROM typed_listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id, ingested_at
        ORDER BY created_at DESC, source_file DESC, host_id DESC, property_type DESC,
            room_type DESC, city DESC, country DESC, accommodates DESC, bedrooms DESC,
            bathrooms DESC, price_per_night DESC)
),
delivered_hosts AS (
    SELECT * FROM typed_hosts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY host_id, ingested_at
        ORDER BY created_at DESC, source_file DESC, host_name DESC, host_since DESC,
            is_superhost DESC, response_rate DESC)
),
loaded_hosts AS (
    SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost,
        response_rate,
        if(response_rate > 95, 'very_good', if(response_rate > 80, 'good',
            if(response_rate > 60, 'fair', 'poor'))) AS response_rate_tag,
        created_at, ingested_at, source_file
    FROM delivered_hosts
),

-- Each key's current row as it stood after each run.
bookings_by_run AS (
    SELECT b.*, run_no, stamp, ingested_at >= since AS is_new
    FROM loaded_bookings b JOIN runs ON ingested_at < until
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY booking_id, run_no)
),
listings_by_run AS (
    SELECT l.*, run_no, stamp, ingested_at >= since AS is_new
    FROM loaded_listings l JOIN runs ON ingested_at < until
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY listing_id, run_no)
),
hosts_by_run AS (
    SELECT h.*, run_no, stamp, ingested_at >= since AS is_new
    FROM loaded_hosts h JOIN runs ON ingested_at < until
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY host_id, run_no)
),

current_bookings AS (
    SELECT * FROM loaded_bookings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY booking_id)
),
current_listings AS (
    SELECT * FROM loaded_listings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY listing_id)
),
current_hosts AS (
    SELECT * FROM loaded_hosts
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY host_id)
),

listing_versions AS (
    SELECT *, ingested_at AS valid_from,
        lead(ingested_at) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS valid_to
    FROM loaded_listings WHERE listing_id IS NOT NULL
),
host_versions AS (
    SELECT *, ingested_at AS valid_from,
        lead(ingested_at) OVER (PARTITION BY host_id ORDER BY ingested_at) AS valid_to
    FROM loaded_hosts WHERE host_id IS NOT NULL
),

-- Current bookings with their listing's place and price, and what they earn.
placed_bookings AS (
    SELECT b.*, l.country, l.city, l.price_per_night,
        coalesce(lower(trim(booking_status, ' ')) = 'cancelled', false) AS cancelled,
        if(cancelled, 0, coalesce(total_amount, 0))::DECIMAL(28, 2) AS earned
    FROM current_bookings b LEFT JOIN current_listings l USING (listing_id)
),
stays AS (
    SELECT booking_id, listing_id, booking_date, booking_date + nights_booked AS checkout_date
    FROM placed_bookings
    WHERE NOT cancelled AND nights_booked BETWEEN 1 AND 365
        AND booking_id IS NOT NULL AND listing_id IS NOT NULL AND booking_date IS NOT NULL
),

-- Every raw row of every entity, with its typed key as text.
deliveries AS (
    SELECT 'bookings' AS entity, booking_id AS key_value, created_at, ingested_at, source_file
    FROM typed_bookings
    UNION ALL
    SELECT 'listings', listing_id::VARCHAR, created_at, ingested_at, source_file FROM typed_listings
    UNION ALL
    SELECT 'hosts', host_id::VARCHAR, created_at, ingested_at, source_file FROM typed_hosts
),

-- Every raw value of every entity, and whether it fails to convert.
raw_values AS (
    {raw_values}
)
