-- Stays, rooms and guests per hotel market and night, over the booked rows of the unified log.
WITH booked AS (
  SELECT DISTINCT * FROM search_log WHERE is_booking = 1
), stays AS (
  SELECT hotel_market, srch_ci, srch_co, srch_rm_cnt, srch_adults_cnt, srch_children_cnt FROM booked
  UNION ALL
  SELECT hotel_market, srch_ci, srch_co, srch_rm_cnt, srch_adults_cnt, srch_children_cnt FROM search_requests
), dated AS (
  SELECT *,
    CASE WHEN srch_ci = '2161-10-00' THEN DATE '2016-01-20'
         WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_ci AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_co AS DATE) END AS co
  FROM stays
), nights AS (
  SELECT CAST(n AS DATE) AS night FROM generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2016-12-31', INTERVAL 1 DAY) AS s(n)
)
SELECT hotel_market, night, COUNT(*) AS stays,
  CAST(SUM(COALESCE(srch_rm_cnt, 0)) AS BIGINT) AS rooms,
  CAST(SUM(COALESCE(srch_adults_cnt, 0) + COALESCE(srch_children_cnt, 0)) AS BIGINT) AS guests
FROM dated JOIN nights ON night >= ci AND night < co
GROUP BY hotel_market, night
