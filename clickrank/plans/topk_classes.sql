-- Each request's five highest-scoring classes, scores being the destination's booking shares per class.
WITH counts AS (
    SELECT srch_destination_id, hotel_cluster, count(*) AS n FROM search_log
    WHERE is_booking = 1 AND hotel_cluster IS NOT NULL AND srch_destination_id IS NOT NULL
    GROUP BY srch_destination_id, hotel_cluster
),
ordered AS (
    SELECT srch_destination_id, list(hotel_cluster ORDER BY n DESC, hotel_cluster ASC) AS scored
    FROM counts
    WHERE hotel_cluster BETWEEN 0 AND 99
    GROUP BY srch_destination_id
)
SELECT r.id,
       CAST(list_concat(coalesce(o.scored, CAST([] AS INTEGER[])),
                        list_filter(range(100), lambda c: NOT list_contains(coalesce(o.scored, CAST([] AS INTEGER[])), c)))[1:5]
            AS INTEGER[]) AS items
FROM search_requests r
LEFT JOIN ordered o ON o.srch_destination_id = r.srch_destination_id
