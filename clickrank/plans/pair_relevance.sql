-- Bookings, clicks and relevance (click weight 0.2) per key column, key value and hotel cluster.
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
)
SELECT key_name, key_value, item, bookings, clicks,
       CAST(bookings AS DOUBLE) + CAST(0.2 AS DOUBLE) * CAST(clicks AS DOUBLE) AS relevance
FROM pairs
