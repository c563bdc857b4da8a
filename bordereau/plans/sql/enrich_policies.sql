-- uses: main_rows
SELECT policy_id, claim_id, asl_normalized, wprem, sub, cov, terr, year, qtr, acc_year, acc_qtr,
       rep_year, rep_qtr, prem, policy_size_band, exp_ind, mcg, exp_base, expo, wexpo
FROM main_rows
WHERE is_gl
