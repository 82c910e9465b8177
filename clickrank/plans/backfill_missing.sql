-- The destination-model list only for requests without a distance-model list.
WITH keyed AS (
    SELECT 'orig_destination_distance' AS key_name, CAST(orig_destination_distance AS DOUBLE) AS key_value,
           hotel_cluster AS item, is_booking FROM search_log
    UNION ALL
    SELECT 'srch_destination_id', CAST(srch_destination_id AS DOUBLE), hotel_cluster, is_booking FROM search_log
    UNION ALL
    SELECT 'user_id', CAST(user_id AS DOUBLE), hotel_cluster, is_booking FROM search_log
    UNION ALL
    SELECT 'hotel_market', CAST(hotel_market AS DOUBLE), hotel_cluster, is_booking FROM search_log
),
pairs AS (
    SELECT key_name, key_value, item,
           count(*) FILTER (WHERE is_booking = 1) AS bookings,
           count(*) FILTER (WHERE is_booking = 0) AS clicks
    FROM keyed
    WHERE key_value IS NOT NULL AND NOT isnan(key_value) AND item IS NOT NULL
    GROUP BY key_name, key_value, item
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY key_name, key_value
        ORDER BY CAST(bookings AS DOUBLE) + CAST(0.2 AS DOUBLE) * CAST(clicks AS DOUBLE) DESC, item ASC) AS rnk
    FROM pairs
),
models AS (
    SELECT key_name, key_value, list(item ORDER BY rnk) AS items
    FROM ranked
    WHERE rnk <= 5
    GROUP BY key_name, key_value
)
SELECT r.id, coalesce(m1.items, m2.items) AS items
FROM search_requests r
LEFT JOIN models m1 ON m1.key_name = 'orig_destination_distance'
    AND m1.key_value = CAST(r.orig_destination_distance AS DOUBLE) AND NOT isnan(CAST(r.orig_destination_distance AS DOUBLE))
LEFT JOIN models m2 ON m2.key_name = 'srch_destination_id'
    AND m2.key_value = CAST(r.srch_destination_id AS DOUBLE) AND NOT isnan(CAST(r.srch_destination_id AS DOUBLE))
