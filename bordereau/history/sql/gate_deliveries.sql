-- uses: delivered_records as raw_rows, standard_staging as staged_rows, screened_rows
WITH assessed AS (
    SELECT delivery_id, d.carrier_code, d.eval_date, received_at,
           count(record_id) AS row_count,
           count(*) FILTER (reasons != 'EARNED_GT_WRITTEN') AS staged_errors,
           count(*) FILTER (contains(reasons, 'EARNED_GT_WRITTEN')) AS fact_errors,
           CASE WHEN row_count = 0 THEN 'empty' WHEN staged_errors > 0 THEN 'staging_error'
                WHEN fact_errors > 0 THEN 'fact_error' ELSE 'passed' END AS outcome
    FROM deliveries d LEFT JOIN screened_rows USING (delivery_id)
    GROUP BY delivery_id, d.carrier_code, d.eval_date, received_at
)
SELECT * EXCLUDE (received_at), outcome = 'passed' AND NOT EXISTS (
           FROM assessed later
           WHERE later.carrier_code = j.carrier_code AND later.eval_date = j.eval_date
             AND later.outcome = 'passed'
             AND (later.received_at, later.delivery_id) > (j.received_at, j.delivery_id)
       ) AS publishable
FROM assessed j
