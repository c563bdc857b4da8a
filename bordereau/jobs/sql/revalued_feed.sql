-- The main feed a quarter later.
-- uses: main_feed
SELECT * REPLACE (DATE '2026-03-31' AS eval_date) FROM main_feed
