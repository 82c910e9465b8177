-- Clicks and bookings per event day over rows whose event time parses.
SELECT CAST(ts AS DATE) AS event_date,
       count(*) FILTER (WHERE is_booking = 0) AS count_click,
       count(*) FILTER (WHERE is_booking = 1) AS count_booking
FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM search_log) s
WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE)
