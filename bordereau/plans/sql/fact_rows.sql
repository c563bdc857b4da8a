-- The published columns of the general-liability rows of staged_rows.
-- uses: enriched_rows
SELECT COLUMNS('^(record_id|delivery_id|carrier_code)$'),
       submission_id, eval_date, policy_id, location_id, claim_id, claimant_id,
       policy_eff_date, policy_exp_date, policy_size_band, st, sub, terr, zip_cd, mcg, class,
       year, qtr, acc_year, acc_qtr, rep_year, rep_qtr, top, cov, exp_ind, exp_base, tol, sol,
       claim_status, status_date, wprem, prem, expo, wexpo, tl_paid_indem, tl_inc_indem,
       p_alae, i_alae, tl_paid_ulae, tl_inc_ulae, p_occs, i_occs, qc_flag
FROM enriched_rows
WHERE is_gl
