-- 186 features (raw, time, one-hot, ranks) per labelled train booking and per request, stacked.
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
    SELECT 'train' AS split, CAST(NULL AS BIGINT) AS id, hotel_cluster, * EXCLUDE (hotel_cluster) FROM search_log WHERE is_booking = 1 AND hotel_cluster IS NOT NULL
    UNION ALL BY NAME
    SELECT 'test' AS split, id, CAST(NULL AS INTEGER) AS hotel_cluster, * EXCLUDE (id) FROM search_requests
),
lists AS (
    SELECT r.*,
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
),
feats AS (
    SELECT split, id, hotel_cluster AS label,
       CASE WHEN orig_destination_distance IS NULL OR isnan(orig_destination_distance) THEN -1.0 ELSE orig_destination_distance END AS orig_destination_distance,
       coalesce(is_mobile, -1) AS is_mobile, coalesce(is_package, -1) AS is_package,
       coalesce(srch_adults_cnt, -1) AS srch_adults_cnt, coalesce(srch_children_cnt, -1) AS srch_children_cnt,
       coalesce(srch_rm_cnt, -1) AS srch_rm_cnt,
       coalesce(CAST(isodow(ts) - 1 AS INTEGER), -1) AS date_time_dow,
       coalesce(CAST(hour(ts) AS INTEGER), -1) AS date_time_hour,
       coalesce(CAST(month(ts) AS INTEGER), -1) AS date_time_month,
       coalesce(CAST(isodow(ci) - 1 AS INTEGER), -1) AS srch_ci_dow,
       coalesce(CAST(month(ci) AS INTEGER), -1) AS srch_ci_month,
       coalesce(CAST(isodow(co) - 1 AS INTEGER), -1) AS srch_co_dow,
       coalesce(CAST(month(co) AS INTEGER), -1) AS srch_co_month,
       coalesce(CAST(trunc(date_diff('second', ts, CAST(ci AS TIMESTAMP)) / 86400.0) AS INTEGER), 1000) AS booking_window,
       coalesce(CAST(date_diff('day', ci, co) AS INTEGER), -1) AS length_of_stay,
       CAST(list_transform((SELECT list({'f': field, 'v': value} ORDER BY CASE field WHEN 'site_name' THEN 0 WHEN 'posa_continent' THEN 1 WHEN 'user_location_country' THEN 2 WHEN 'user_location_region' THEN 3 WHEN 'channel' THEN 4 WHEN 'srch_destination_type_id' THEN 5 WHEN 'hotel_continent' THEN 6 WHEN 'hotel_country' THEN 7 END, position) FROM (SELECT DISTINCT field, position, value FROM feature_vocab WHERE field IN ('site_name', 'posa_continent', 'user_location_country', 'user_location_region', 'channel', 'srch_destination_type_id', 'hotel_continent', 'hotel_country'))), lambda x: CASE WHEN CASE x.f WHEN 'site_name' THEN site_name WHEN 'posa_continent' THEN posa_continent WHEN 'user_location_country' THEN user_location_country WHEN 'user_location_region' THEN user_location_region WHEN 'channel' THEN channel WHEN 'srch_destination_type_id' THEN srch_destination_type_id WHEN 'hotel_continent' THEN hotel_continent WHEN 'hotel_country' THEN hotel_country END = x.v THEN 1 ELSE 0 END) AS INTEGER[]) AS one_hot,
       CAST(list_transform(range(100), lambda c: CASE WHEN len(merged) = 0 OR list_position(list_reverse(merged), c) IS NULL THEN 100
         ELSE len(merged) + 1 - list_position(list_reverse(merged), c) END) AS INTEGER[]) AS ranks
    FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS ci, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(srch_co AS DATE) END AS co FROM lists) p
)
SELECT split, id, label, list_concat(list_concat([CAST(orig_destination_distance AS DOUBLE), CAST(is_mobile AS DOUBLE), CAST(is_package AS DOUBLE), CAST(srch_adults_cnt AS DOUBLE), CAST(srch_children_cnt AS DOUBLE), CAST(srch_rm_cnt AS DOUBLE), CAST(date_time_dow AS DOUBLE), CAST(date_time_hour AS DOUBLE), CAST(date_time_month AS DOUBLE), CAST(srch_ci_dow AS DOUBLE), CAST(srch_ci_month AS DOUBLE), CAST(srch_co_dow AS DOUBLE), CAST(srch_co_month AS DOUBLE), CAST(booking_window AS DOUBLE), CAST(length_of_stay AS DOUBLE)],
       CAST(one_hot AS DOUBLE[])), CAST(ranks AS DOUBLE[])) AS features
FROM feats
