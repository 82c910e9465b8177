-- The five most relevant hotel clusters (click weight 0.2) per key column and key value, with rank.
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
           CAST(count(*) FILTER (WHERE is_booking = 1) AS DOUBLE)
             + CAST(0.2 AS DOUBLE) * CAST(count(*) FILTER (WHERE is_booking = 0) AS DOUBLE) AS relevance
    FROM keyed
    WHERE key_value IS NOT NULL AND NOT isnan(key_value) AND item IS NOT NULL
    GROUP BY key_name, key_value, item
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key_name, key_value ORDER BY relevance DESC, item ASC) AS rnk
    FROM pairs
)
SELECT key_name, key_value, CAST(rnk AS INTEGER) AS rank, item, relevance
FROM ranked
WHERE rnk <= 5
