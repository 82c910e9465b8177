-- Both logs in one 26-column layout tagged by split, every row kept.
SELECT CAST(-1 AS BIGINT) AS id, 'train' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster
FROM search_log
UNION ALL
SELECT id, 'test' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, 1 AS is_booking, 1 AS cnt, hotel_continent, hotel_country, hotel_market, CAST(NULL AS INTEGER) AS hotel_cluster
FROM search_requests
