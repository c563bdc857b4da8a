-- Each delivery with the current delivery of its submission.
SELECT *, arg_max(delivery_id, (received_at, delivery_id))
              OVER (PARTITION BY carrier_code, eval_date) AS current_delivery_id
FROM deliveries
