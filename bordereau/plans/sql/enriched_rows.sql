-- Every derived value for the rows of staged_rows, whatever their line.
WITH amounts AS (
    SELECT *,
           coalesce(asl_normalized IN ('171', '172', '181', '182'), false) AS is_gl,
           if(claim_id IS NULL, NULL, 1) AS i_occs,
           if(pd_indem > 0, i_occs, NULL) AS p_occs,
           i_occs * round(ifnull(pd_indem, 0))::BIGINT AS tl_paid_indem,
           i_occs * round(list_sum([0, pd_indem, case_rsv, -recovery_amt]))::BIGINT AS tl_inc_indem,
           i_occs * round(ifnull(p_alae_raw, 0))::BIGINT AS p_alae,
           i_occs * round(ifnull(i_alae_raw, 0))::BIGINT AS i_alae,
           if(carrier_code = 'CARRIER_A', i_occs, NULL) AS has_ulae,
           has_ulae * round(ifnull(p_ulae_raw, 0))::BIGINT AS tl_paid_ulae,
           has_ulae * round(ifnull(i_ulae_raw, 0))::BIGINT AS tl_inc_ulae,
           if(policy_exp_date <= policy_eff_date, 1, policy_exp_date - policy_eff_date) AS term,
           least(greatest(eval_date - policy_eff_date, 0), term) AS days_run,
           sign(wprem) * ((abs(wprem::HUGEINT) * days_run * 2000 + term) // (2 * term)) AS mills,
           mills::DECIMAL(34, 0) * 0.001 AS prem
    FROM staged_rows
)
SELECT *, state AS st, class_cd AS class, zip_cd[:3] AS terr, NULL::VARCHAR AS mcg,
       CASE WHEN asl_normalized IN ('171', '172') THEN 'GL-PO'
            WHEN asl_normalized IN ('181', '182') THEN 'GL-PC' END AS sub,
       CASE WHEN asl_normalized IN ('171', '181') THEN 'OCC'
            WHEN asl_normalized IN ('172', '182') THEN 'CM' END AS cov,
       CASE clm_status_raw WHEN 'OPEN' THEN 'O' WHEN 'CLSD' THEN 'C' WHEN 'REOP' THEN 'R' END
           AS claim_status,
       year(policy_eff_date)::INT AS year, quarter(policy_eff_date)::INT AS qtr,
       year(acc_date)::INT AS acc_year, quarter(acc_date)::INT AS acc_qtr,
       year(rpt_date)::INT AS rep_year, quarter(rpt_date)::INT AS rep_qtr,
       if(i_occs = 1, rpt_date, NULL) AS status_date,
       expo IS NOT NULL OR wexpo IS NOT NULL AS exp_ind,
       -- The standard size bands of policies and of losses.
       CASE WHEN wprem BETWEEN 0 AND 5000 THEN 'MICRO'
            WHEN wprem BETWEEN 5001 AND 25000 THEN 'SMALL'
            WHEN wprem BETWEEN 25001 AND 100000 THEN 'MEDIUM'
            WHEN wprem BETWEEN 100001 AND 500000 THEN 'LARGE'
            WHEN wprem BETWEEN 500001 AND 999999999 THEN 'JUMBO' END AS policy_size_band,
       CASE WHEN tl_inc_indem = 0 AND i_alae > 0 THEN '0'
            WHEN tl_inc_indem BETWEEN 1 AND 5000 THEN '1'
            WHEN tl_inc_indem BETWEEN 5001 AND 10000 THEN '2'
            WHEN tl_inc_indem BETWEEN 10001 AND 25000 THEN '3'
            WHEN tl_inc_indem BETWEEN 25001 AND 50000 THEN '4'
            WHEN tl_inc_indem BETWEEN 50001 AND 100000 THEN '5'
            WHEN tl_inc_indem BETWEEN 100001 AND 250000 THEN '6'
            WHEN tl_inc_indem BETWEEN 250001 AND 500000 THEN '7'
            WHEN tl_inc_indem BETWEEN 500001 AND 1000000 THEN '8'
            WHEN tl_inc_indem BETWEEN 1000001 AND 2000000 THEN '9'
            WHEN tl_inc_indem BETWEEN 2000001 AND 3000000 THEN '10'
            WHEN tl_inc_indem BETWEEN 3000001 AND 999999999999 THEN '11' END AS sol,
       list_aggregate([
           if(st IS NULL, 'MISSING_STATE', NULL),
           if(policy_eff_date IS NULL, 'MISSING_YEAR', NULL),
           if(class IS NULL AND mills > 0, 'MISSING_CLASS', NULL),
           if(mills > wprem::HUGEINT * 1001, 'EARNED_GT_WRITTEN', NULL),
           if(tl_inc_indem < 0, 'NEGATIVE_INCURRED', NULL),
           if(policy_eff_date > CASE cov WHEN 'OCC' THEN acc_date WHEN 'CM' THEN rpt_date END,
              if(cov = 'OCC', 'LOSS_BEFORE_INCEPTION', 'CLAIM_BEFORE_INCEPTION'), NULL),
           if(i_occs = 1, 'STATUS_DATE_PROXY', NULL),
           if(i_occs = 1 AND ifnull(wprem, 0) = 0, 'LOSS_ON_ZERO_PREM', NULL)
       ], 'string_agg', ';') AS qc_flag
FROM amounts
