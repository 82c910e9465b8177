-- Rank features from the click-weight-0.05 cascade for train bookings and requests, stacked.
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
        ORDER BY CAST(bookings AS DOUBLE) + CAST(0.05 AS DOUBLE) * CAST(clicks AS DOUBLE) DESC, item ASC) AS rnk
    FROM pairs
),
models AS (
    SELECT key_name, key_value, list(item ORDER BY rnk) AS items
    FROM ranked
    WHERE rnk <= 5
    GROUP BY key_name, key_value
),
rows AS (
    SELECT 'train' AS split, CAST(NULL AS BIGINT) AS id, hotel_cluster, * EXCLUDE (hotel_cluster) FROM search_log WHERE is_booking = 1
    UNION ALL BY NAME
    SELECT 'test' AS split, id, CAST(NULL AS INTEGER) AS hotel_cluster, * EXCLUDE (id) FROM search_requests
),
lists AS (
    SELECT r.split, r.id, r.hotel_cluster,
           list_concat(list_concat(coalesce(m1.items, CAST([] AS INTEGER[])), coalesce(m2.items, CAST([] AS INTEGER[]))),
                       list_concat(coalesce(m3.items, CAST([] AS INTEGER[])), coalesce(m4.items, CAST([] AS INTEGER[]))))[1:5] AS merged
    FROM rows r
    LEFT JOIN models m1 ON m1.key_name = 'orig_destination_distance'
        AND m1.key_value = CAST(r.orig_destination_distance AS DOUBLE) AND NOT isnan(CAST(r.orig_destination_distance AS DOUBLE))
    LEFT JOIN models m2 ON m2.key_name = 'srch_destination_id'
        AND m2.key_value = CAST(r.srch_destination_id AS DOUBLE) AND NOT isnan(CAST(r.srch_destination_id AS DOUBLE))
    LEFT JOIN models m3 ON m3.key_name = 'user_id'
        AND m3.key_value = CAST(r.user_id AS DOUBLE) AND NOT isnan(CAST(r.user_id AS DOUBLE))
    LEFT JOIN models m4 ON m4.key_name = 'hotel_market'
        AND m4.key_value = CAST(r.hotel_market AS DOUBLE) AND NOT isnan(CAST(r.hotel_market AS DOUBLE))
)
SELECT split, id, hotel_cluster, CAST(list_transform(range(100), lambda c: CASE WHEN len(merged) = 0 OR list_position(list_reverse(merged), c) IS NULL THEN 100
         ELSE len(merged) + 1 - list_position(list_reverse(merged), c) END) AS INTEGER[]) AS ranks
FROM lists
