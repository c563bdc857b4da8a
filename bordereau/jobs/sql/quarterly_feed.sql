-- The main feed once for each quarter end of 2025.
-- uses: main_feed
SELECT main_feed.* REPLACE (last_day(make_date(2025, month, 1)) AS eval_date)
FROM main_feed, (VALUES (3), (6), (9), (12)) quarters(month)
