-- uses: replace_submissions
WITH cells AS (
    SELECT carrier_code, acc_year, 12 * (year(eval_date)::INT - acc_year + 1) AS dev_months,
           sum(tl_paid_indem)::BIGINT AS paid, sum(tl_inc_indem)::BIGINT AS incurred,
           sum(i_alae)::BIGINT AS incurred_alae, count(DISTINCT claim_id) AS claim_count,
           count(DISTINCT claim_id) FILTER (claim_status IN ('O', 'R')) AS open_count
    FROM replace_submissions
    WHERE claim_id IS NOT NULL AND year(eval_date) >= acc_year
      AND strftime(eval_date, '%m-%d') = '12-31'
    GROUP BY ALL
)
SELECT cell.*, cell.paid - ifnull(earlier.paid, 0) AS paid_in_year
FROM cells cell
LEFT JOIN cells earlier ON earlier.carrier_code = cell.carrier_code
    AND earlier.acc_year = cell.acc_year AND earlier.dev_months = cell.dev_months - 12
