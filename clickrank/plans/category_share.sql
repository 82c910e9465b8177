-- Each top value's share of all booking rows, in percent rounded half to even.
WITH unified AS (
    SELECT CAST(-1 AS BIGINT) AS id, 'train' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster
    FROM search_log
    UNION
    SELECT id, 'test' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, 1 AS is_booking, 1 AS cnt, hotel_continent, hotel_country, hotel_market, CAST(NULL AS INTEGER) AS hotel_cluster
    FROM search_requests
),
prof AS (SELECT * FROM unified WHERE is_booking = 1 AND split IS NOT NULL),
vals AS (
    SELECT 'site_name' AS field, site_name AS value, split FROM prof
    UNION ALL
    SELECT 'posa_continent' AS field, posa_continent AS value, split FROM prof
    UNION ALL
    SELECT 'user_location_country' AS field, user_location_country AS value, split FROM prof
    UNION ALL
    SELECT 'user_location_region' AS field, user_location_region AS value, split FROM prof
    UNION ALL
    SELECT 'channel' AS field, channel AS value, split FROM prof
    UNION ALL
    SELECT 'srch_destination_type_id' AS field, srch_destination_type_id AS value, split FROM prof
    UNION ALL
    SELECT 'hotel_continent' AS field, hotel_continent AS value, split FROM prof
    UNION ALL
    SELECT 'hotel_country' AS field, hotel_country AS value, split FROM prof
),
counts AS (
    SELECT field, value, count(*) AS bookings,
           count(*) FILTER (WHERE split = 'train') AS train,
           count(*) FILTER (WHERE split = 'test') AS test
    FROM vals GROUP BY field, value
),
top AS (
    SELECT *, sum(bookings) OVER (PARTITION BY field) AS total,
           sum(train) OVER (PARTITION BY field) AS train_total,
           sum(test) OVER (PARTITION BY field) AS test_total,
           row_number() OVER (PARTITION BY field ORDER BY bookings DESC, value ASC NULLS LAST) AS rnk
    FROM counts
    QUALIFY rnk <= 20
)
SELECT field, CAST(rnk AS INTEGER) AS rank, value, bookings, CASE WHEN total > 0 THEN round_even(CAST(bookings AS DOUBLE) * 100.0 / total * 100.0, 0) / 100.0 END AS share_pct FROM top
