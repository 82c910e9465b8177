-- Clicks, bookings, train and test bookings per check-in day and hotel cluster.
WITH unified AS (
    SELECT CAST(-1 AS BIGINT) AS id, 'train' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster
    FROM search_log
    UNION
    SELECT id, 'test' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, 1 AS is_booking, 1 AS cnt, hotel_continent, hotel_country, hotel_market, CAST(NULL AS INTEGER) AS hotel_cluster
    FROM search_requests
),
daily AS (
    SELECT d, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, hotel_cluster,
           count(*) FILTER (WHERE is_booking = 0) AS count_click,
           count(*) FILTER (WHERE is_booking = 1) AS count_booking,
           count(*) FILTER (WHERE is_booking = 1 AND split = 'train') AS count_booking_train,
           count(*) FILTER (WHERE is_booking = 1 AND split = 'test') AS count_booking_test
    FROM (SELECT *, CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS d FROM unified) x
    GROUP BY d, hotel_cluster
)
SELECT year, month, day, hotel_cluster, count_click, count_booking, count_booking_train, count_booking_test FROM daily
