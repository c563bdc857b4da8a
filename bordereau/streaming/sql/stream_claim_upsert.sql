-- uses: delivered_records as raw_rows, standard_staging as staged_rows, fact_rows
SELECT carrier_code, claim_id, eval_date, delivery_id,
       arg_max_null(policy_id, record_id) AS policy_id,
       arg_max_null(claim_status, record_id) AS claim_status,
       count(*) AS row_count,
       sum(tl_paid_indem)::BIGINT AS paid, sum(tl_inc_indem)::BIGINT AS incurred
FROM fact_rows JOIN deliveries USING (delivery_id, carrier_code, eval_date)
WHERE claim_id IS NOT NULL
GROUP BY carrier_code, claim_id, eval_date, received_at, delivery_id
QUALIFY 1 = row_number() OVER (PARTITION BY carrier_code, claim_id
                               ORDER BY eval_date DESC, received_at DESC, delivery_id DESC)
