-- The accepted CSV records with their submission.
-- uses: load_feed_csv
SELECT *, 'CARRIER_C' AS carrier_code, DATE '2025-12-31' AS eval_date,
       NULL AS record_id, NULL AS delivery_id
FROM load_feed_csv
