-- Each record of a registered delivery once, with its submission.
SELECT * FROM (SELECT DISTINCT * FROM delivery_rows) JOIN deliveries USING (delivery_id)
