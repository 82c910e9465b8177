-- MAP@k, k = 1..5, of the cascade at click weight 0.2 fitted before 2014-07-01, scored on later bookings.
WITH grid1 AS (SELECT 1 AS grid_id, 'all' AS period, CAST(0.2 AS DOUBLE) AS click_weight),
tagged AS (
    SELECT *, unnest(CASE WHEN ts < TIMESTAMP '2014-01-01 00:00:00' THEN ['2013', 'all']
                          WHEN ts >= TIMESTAMP '2014-01-01 00:00:00' THEN ['2014', 'all']
                          ELSE ['all'] END) AS period
    FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM search_log) s
    WHERE ts < TIMESTAMP '2014-07-01 00:00:00'
),
keyed AS (
    SELECT period, 'orig_destination_distance' AS key_name, CAST(orig_destination_distance AS DOUBLE) AS key_value,
           hotel_cluster AS item, is_booking FROM tagged
    UNION ALL
    SELECT period, 'srch_destination_id', CAST(srch_destination_id AS DOUBLE), hotel_cluster, is_booking FROM tagged
    UNION ALL
    SELECT period, 'user_id', CAST(user_id AS DOUBLE), hotel_cluster, is_booking FROM tagged
    UNION ALL
    SELECT period, 'hotel_market', CAST(hotel_market AS DOUBLE), hotel_cluster, is_booking FROM tagged
),
pairs AS (
    SELECT period, key_name, key_value, item,
           count(*) FILTER (WHERE is_booking = 1) AS bookings,
           count(*) FILTER (WHERE is_booking = 0) AS clicks
    FROM keyed
    WHERE key_value IS NOT NULL AND NOT isnan(key_value) AND item IS NOT NULL
    GROUP BY period, key_name, key_value, item
),
ranked AS (
    SELECT g.grid_id, p.key_name, p.key_value, p.item, row_number() OVER (
        PARTITION BY g.grid_id, p.key_name, p.key_value
        ORDER BY CAST(p.bookings AS DOUBLE) + g.click_weight * CAST(p.clicks AS DOUBLE) DESC, p.item ASC) AS rnk
    FROM pairs p JOIN grid1 g ON g.period = p.period
),
models AS (
    SELECT grid_id, key_name, key_value, list(item ORDER BY rnk) AS items
    FROM ranked WHERE rnk <= 5
    GROUP BY grid_id, key_name, key_value
),
evals AS (
    SELECT *, hotel_cluster AS label FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM search_log) s
    WHERE is_booking = 1 AND hotel_cluster IS NOT NULL AND ts >= TIMESTAMP '2014-07-01 00:00:00'
),
lists AS (
    SELECT r.grid_id, r.label,
           list_concat(list_concat(coalesce(m1.items, CAST([] AS INTEGER[])), coalesce(m2.items, CAST([] AS INTEGER[]))),
                       list_concat(coalesce(m3.items, CAST([] AS INTEGER[])), coalesce(m4.items, CAST([] AS INTEGER[]))))[1:5] AS merged
    FROM (SELECT *, unnest((SELECT list(grid_id ORDER BY grid_id) FROM grid1)) AS grid_id FROM evals) r
    LEFT JOIN models m1 ON m1.grid_id = r.grid_id AND m1.key_name = 'orig_destination_distance'
        AND m1.key_value = CAST(r.orig_destination_distance AS DOUBLE) AND NOT isnan(CAST(r.orig_destination_distance AS DOUBLE))
    LEFT JOIN models m2 ON m2.grid_id = r.grid_id AND m2.key_name = 'srch_destination_id'
        AND m2.key_value = CAST(r.srch_destination_id AS DOUBLE) AND NOT isnan(CAST(r.srch_destination_id AS DOUBLE))
    LEFT JOIN models m3 ON m3.grid_id = r.grid_id AND m3.key_name = 'user_id'
        AND m3.key_value = CAST(r.user_id AS DOUBLE) AND NOT isnan(CAST(r.user_id AS DOUBLE))
    LEFT JOIN models m4 ON m4.grid_id = r.grid_id AND m4.key_name = 'hotel_market'
        AND m4.key_value = CAST(r.hotel_market AS DOUBLE) AND NOT isnan(CAST(r.hotel_market AS DOUBLE))
)
SELECT k, (SELECT count(*) FROM lists) AS rows,
       (SELECT avg(coalesce(1.0 / list_position(merged[1:k], label), 0.0)) FROM lists) AS map
FROM (SELECT CAST(range AS INTEGER) AS k FROM range(1, 6)) ks
