-- Weekday, hour, month, booking window and length of stay for each request.
SELECT id,
       coalesce(CAST(isodow(ts) - 1 AS INTEGER), -1) AS date_time_dow,
       coalesce(CAST(hour(ts) AS INTEGER), -1) AS date_time_hour,
       coalesce(CAST(month(ts) AS INTEGER), -1) AS date_time_month,
       coalesce(CAST(isodow(ci) - 1 AS INTEGER), -1) AS srch_ci_dow,
       coalesce(CAST(month(ci) AS INTEGER), -1) AS srch_ci_month,
       coalesce(CAST(isodow(co) - 1 AS INTEGER), -1) AS srch_co_dow,
       coalesce(CAST(month(co) AS INTEGER), -1) AS srch_co_month,
       coalesce(CAST(trunc(date_diff('second', ts, CAST(ci AS TIMESTAMP)) / 86400.0) AS INTEGER), 1000) AS booking_window,
       coalesce(CAST(date_diff('day', ci, co) AS INTEGER), -1) AS length_of_stay
FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN regexp_full_match(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CASE WHEN srch_ci = '2161-10-00' THEN '2016-01-20' ELSE srch_ci END AS DATE) END AS ci, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(srch_co AS DATE) END AS co FROM search_requests) p
