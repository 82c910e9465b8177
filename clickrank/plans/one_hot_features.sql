-- Each request's eight categorical codes one-hot encoded against the vocabularies.
SELECT id, CAST(list_transform((SELECT list({'f': field, 'v': value} ORDER BY CASE field WHEN 'site_name' THEN 0 WHEN 'posa_continent' THEN 1 WHEN 'user_location_country' THEN 2 WHEN 'user_location_region' THEN 3 WHEN 'channel' THEN 4 WHEN 'srch_destination_type_id' THEN 5 WHEN 'hotel_continent' THEN 6 WHEN 'hotel_country' THEN 7 END, position) FROM (SELECT DISTINCT field, position, value FROM feature_vocab WHERE field IN ('site_name', 'posa_continent', 'user_location_country', 'user_location_region', 'channel', 'srch_destination_type_id', 'hotel_continent', 'hotel_country'))), lambda x: CASE WHEN CASE x.f WHEN 'site_name' THEN site_name WHEN 'posa_continent' THEN posa_continent WHEN 'user_location_country' THEN user_location_country WHEN 'user_location_region' THEN user_location_region WHEN 'channel' THEN channel WHEN 'srch_destination_type_id' THEN srch_destination_type_id WHEN 'hotel_continent' THEN hotel_continent WHEN 'hotel_country' THEN hotel_country END = x.v THEN 1 ELSE 0 END) AS INTEGER[]) AS one_hot
FROM search_requests
