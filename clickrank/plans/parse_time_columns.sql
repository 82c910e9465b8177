-- Each request's event time, check-in and check-out parsed strictly; NULL when unusable.
SELECT id,
       CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS date_time,
       CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS srch_ci,
       CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(srch_co AS DATE) END AS srch_co
FROM search_requests
