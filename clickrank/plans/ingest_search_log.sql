-- The typed labelled log: rows whose event time parses, with typed time columns.
SELECT CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS date_time,
       site_name,
       posa_continent,
       user_location_country,
       user_location_region,
       user_location_city,
       orig_destination_distance,
       user_id,
       is_mobile,
       is_package,
       channel,
       CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS srch_ci,
       CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(srch_co AS DATE) END AS srch_co,
       srch_adults_cnt,
       srch_children_cnt,
       srch_rm_cnt,
       srch_destination_id,
       srch_destination_type_id,
       is_booking,
       cnt,
       hotel_continent,
       hotel_country,
       hotel_market,
       hotel_cluster
FROM search_log
WHERE CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
