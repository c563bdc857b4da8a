-- Every delivered row, retries too, with its submission if the delivery is registered.
-- Staging keeps record_id, which here carries the hour in which the row was sent.
SELECT * REPLACE (date_trunc('hour', sent_at) AS record_id)
FROM delivery_rows LEFT JOIN deliveries USING (delivery_id)
