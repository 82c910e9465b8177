-- The four popularity models (top 5) of every tuning-grid setting.
WITH tagged AS (
    SELECT *, unnest(CASE WHEN ts < TIMESTAMP '2014-01-01 00:00:00' THEN ['2013', 'all']
                          WHEN ts >= TIMESTAMP '2014-01-01 00:00:00' THEN ['2014', 'all']
                          ELSE ['all'] END) AS period
    FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM search_log) s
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
    FROM pairs p JOIN tuning_grid g ON g.period = p.period
),
models AS (
    SELECT grid_id, key_name, key_value, list(item ORDER BY rnk) AS items
    FROM ranked WHERE rnk <= 5
    GROUP BY grid_id, key_name, key_value
)
SELECT grid_id, key_name, key_value, items FROM models
