-- The destination popularity model (top 5 at click weight 0.2) over all labelled rows.
WITH pairs AS (
    SELECT srch_destination_id, hotel_cluster AS item,
           count(*) FILTER (WHERE is_booking = 1) AS bookings,
           count(*) FILTER (WHERE is_booking = 0) AS clicks
    FROM search_log
    WHERE srch_destination_id IS NOT NULL AND hotel_cluster IS NOT NULL
    GROUP BY srch_destination_id, hotel_cluster
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY srch_destination_id
        ORDER BY CAST(bookings AS DOUBLE) + CAST(0.2 AS DOUBLE) * CAST(clicks AS DOUBLE) DESC, item ASC) AS rnk
    FROM pairs
)
SELECT srch_destination_id, list(item ORDER BY rnk) AS items
FROM ranked WHERE rnk <= 5
GROUP BY srch_destination_id
