-- Both logs in one layout, missing distances filled with the most frequent one of the same city and destination.
WITH aligned AS (
  SELECT CAST(-1 AS BIGINT) AS id, 'train' AS split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster
  FROM search_log
  UNION ALL
  SELECT id, 'test', date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, 1, 1, hotel_continent, hotel_country, hotel_market, NULL
  FROM search_requests
), counts AS (
  SELECT user_location_city AS city, srch_destination_id AS destination, orig_destination_distance AS distance, COUNT(*) AS n
  FROM aligned
  WHERE orig_destination_distance IS NOT NULL AND NOT isnan(orig_destination_distance)
  GROUP BY ALL
), known AS (
  SELECT city, destination, distance FROM counts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY city, destination ORDER BY n DESC, distance) = 1
)
SELECT id, split, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city,
  CASE WHEN orig_destination_distance IS NULL OR isnan(orig_destination_distance) THEN distance ELSE orig_destination_distance END AS orig_destination_distance,
  user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent, hotel_country, hotel_market, hotel_cluster,
  CASE WHEN orig_destination_distance IS NOT NULL AND NOT isnan(orig_destination_distance) THEN 'given'
       WHEN distance IS NULL THEN 'missing' ELSE 'filled' END AS distance_source
FROM aligned LEFT JOIN known ON city = user_location_city AND destination = srch_destination_id
