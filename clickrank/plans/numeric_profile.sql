-- Minimum, maximum and mean of every numeric column over the booking rows, NaN left out.
WITH unified AS (
    SELECT CAST(-1 AS BIGINT) AS id, 'train' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster
    FROM search_log
    UNION
    SELECT id, 'test' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, 1 AS is_booking, 1 AS cnt, hotel_continent, hotel_country, hotel_market, CAST(NULL AS INTEGER) AS hotel_cluster
    FROM search_requests
),
prof AS (SELECT * FROM unified WHERE is_booking = 1 AND split IS NOT NULL)
SELECT 'orig_destination_distance' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(orig_destination_distance AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'is_mobile' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(is_mobile AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'is_package' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(is_package AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'srch_adults_cnt' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(srch_adults_cnt AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'srch_children_cnt' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(srch_children_cnt AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'srch_rm_cnt' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(srch_rm_cnt AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'srch_destination_id' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(srch_destination_id AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'cnt' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(cnt AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
UNION ALL
SELECT 'hotel_market' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT CAST(hotel_market AS DOUBLE) AS v FROM prof) x WHERE NOT isnan(v)
