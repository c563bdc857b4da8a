-- uses: replace_submissions
WITH observed AS (
    SELECT carrier_code, claim_id, eval_date, arg_max_null(claim_status, record_id) AS claim_status
    FROM replace_submissions WHERE claim_id IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY carrier_code, claim_id ORDER BY eval_date)
            - row_number() OVER (PARTITION BY carrier_code, claim_id, claim_status
                                 ORDER BY eval_date) AS island
    FROM observed
), runs AS (
    SELECT carrier_code, claim_id, claim_status, island,
           min(eval_date) AS valid_from, count(*) AS observations
    FROM islands GROUP BY ALL
)
SELECT carrier_code, claim_id, (row_number() OVER in_order)::INT AS version, claim_status,
       valid_from, lead(valid_from) OVER in_order AS valid_to, observations
FROM runs
WINDOW in_order AS (PARTITION BY carrier_code, claim_id ORDER BY valid_from)
