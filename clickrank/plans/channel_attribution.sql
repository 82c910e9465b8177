-- Bookings per channel, and those credited to it as first and as last click of their path.
WITH log AS (
  SELECT ROW_NUMBER() OVER () AS n, user_id, srch_destination_id AS destination, channel, is_booking,
    CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(date_time AS TIMESTAMP) END AS t
  FROM (SELECT DISTINCT * FROM search_log)
), booked AS (
  SELECT b.n, b.user_id, b.destination, b.channel, b.t, MAX(e.t) AS since
  FROM log b LEFT JOIN log e ON e.is_booking = 1 AND e.user_id = b.user_id AND e.destination = b.destination AND e.t < b.t
  WHERE b.is_booking = 1
  GROUP BY ALL
), clicks AS (
  SELECT b.n, c.channel,
    ROW_NUMBER() OVER (PARTITION BY b.n ORDER BY c.t, c.channel NULLS LAST) AS from_first,
    ROW_NUMBER() OVER (PARTITION BY b.n ORDER BY c.t DESC, c.channel NULLS LAST) AS from_last
  FROM booked b JOIN log c ON c.is_booking = 0 AND c.user_id = b.user_id AND c.destination = b.destination
    AND c.t < b.t AND (b.since IS NULL OR c.t > b.since)
), credits AS (
  SELECT channel, 1 AS own, 0 AS opened, 0 AS closed FROM booked
  UNION ALL
  SELECT CASE WHEN f.n IS NULL THEN b.channel ELSE f.channel END, 0, 1, 0
  FROM booked b LEFT JOIN (FROM clicks WHERE from_first = 1) f ON f.n = b.n
  UNION ALL
  SELECT CASE WHEN l.n IS NULL THEN b.channel ELSE l.channel END, 0, 0, 1
  FROM booked b LEFT JOIN (FROM clicks WHERE from_last = 1) l ON l.n = b.n
)
SELECT channel, CAST(SUM(own) AS BIGINT) AS bookings, CAST(SUM(opened) AS BIGINT) AS first_click, CAST(SUM(closed) AS BIGINT) AS last_click
FROM credits GROUP BY channel
