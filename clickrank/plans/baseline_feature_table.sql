-- 86 baseline features for train bookings and for requests, stacked.
WITH rows AS (
    SELECT 'train' AS split, CAST(NULL AS BIGINT) AS id, hotel_cluster, * EXCLUDE (hotel_cluster) FROM search_log WHERE is_booking = 1
    UNION ALL BY NAME
    SELECT 'test' AS split, id, CAST(NULL AS INTEGER) AS hotel_cluster, * EXCLUDE (id) FROM search_requests
)
SELECT split, id, hotel_cluster,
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
       CAST(list_transform((SELECT list({'f': field, 'v': value} ORDER BY CASE field WHEN 'site_name' THEN 0 WHEN 'posa_continent' THEN 1 WHEN 'user_location_country' THEN 2 WHEN 'user_location_region' THEN 3 WHEN 'channel' THEN 4 WHEN 'srch_destination_type_id' THEN 5 WHEN 'hotel_continent' THEN 6 WHEN 'hotel_country' THEN 7 END, position) FROM (SELECT DISTINCT field, position, value FROM feature_vocab WHERE field IN ('site_name', 'posa_continent', 'user_location_country', 'user_location_region', 'channel', 'srch_destination_type_id', 'hotel_continent', 'hotel_country'))), lambda x: CASE WHEN CASE x.f WHEN 'site_name' THEN site_name WHEN 'posa_continent' THEN posa_continent WHEN 'user_location_country' THEN user_location_country WHEN 'user_location_region' THEN user_location_region WHEN 'channel' THEN channel WHEN 'srch_destination_type_id' THEN srch_destination_type_id WHEN 'hotel_continent' THEN hotel_continent WHEN 'hotel_country' THEN hotel_country END = x.v THEN 1 ELSE 0 END) AS INTEGER[]) AS one_hot
FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS ci, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(srch_co AS DATE) END AS co FROM rows) p
