-- Booking rows of the labelled log, repeats kept.
SELECT * FROM search_log WHERE is_booking = 1
