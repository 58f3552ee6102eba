WITH spans AS (SELECT listing_id, booking_date, checkout_date, count(*) AS n FROM stays GROUP BY ALL),
overlaps_of AS (
    SELECT a.listing_id, a.booking_date, a.checkout_date, (sum(b.n) - 1)::BIGINT AS overlap_count
    FROM spans a JOIN spans b ON a.listing_id = b.listing_id
        AND a.booking_date < b.checkout_date AND b.booking_date < a.checkout_date
    GROUP BY ALL
)
FROM stays JOIN overlaps_of USING (listing_id, booking_date, checkout_date) WHERE overlap_count > 0
