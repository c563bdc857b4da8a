-- The main carrier's raw rows with their submission.
SELECT *, 'CARRIER_B' AS carrier_code, DATE '2025-12-31' AS eval_date,
       NULL AS record_id, NULL AS delivery_id
FROM carrier_b_feed
