-- uses: replace_submissions
WITH claims AS (
    SELECT carrier_code, eval_date, claim_id,
           sum(tl_paid_indem) AS paid, sum(tl_inc_indem) AS incurred
    FROM replace_submissions WHERE claim_id IS NOT NULL GROUP BY ALL
), submissions AS (
    SELECT d.carrier_code, d.eval_date, max(earlier.eval_date) AS prior_eval_date
    FROM deliveries d
    LEFT JOIN deliveries earlier
        ON earlier.carrier_code = d.carrier_code AND earlier.eval_date < d.eval_date
    GROUP BY ALL
), carried AS (
    SELECT c.* REPLACE (s.eval_date AS eval_date)
    FROM claims c JOIN submissions s
        ON s.carrier_code = c.carrier_code AND s.prior_eval_date = c.eval_date
), changes AS (
    SELECT carrier_code, eval_date, claim_id,
           CASE WHEN was.paid IS NULL THEN 'NEW' WHEN now.paid IS NULL THEN 'DROPPED'
                ELSE 'CHANGED' END AS movement,
           (ifnull(now.paid, 0) - ifnull(was.paid, 0))::BIGINT AS paid_change,
           (ifnull(now.incurred, 0) - ifnull(was.incurred, 0))::BIGINT AS incurred_change
    FROM claims now FULL JOIN carried was USING (carrier_code, eval_date, claim_id)
    WHERE now.paid IS DISTINCT FROM was.paid OR now.incurred IS DISTINCT FROM was.incurred
)
SELECT carrier_code, eval_date, claim_id, prior_eval_date, movement, paid_change, incurred_change
FROM changes JOIN submissions USING (carrier_code, eval_date)
