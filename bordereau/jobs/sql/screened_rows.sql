-- The rows of staged_rows with the reasons that keep them out of the fact.
-- uses: enriched_rows
SELECT *,
       list_aggregate([
           if(policy_id IS NULL, 'NO_POLICY', NULL),
           if(asl_normalized IS NULL, 'NO_ASL', NULL),
           if(policy_eff_date IS NULL, 'BAD_EFF_DATE', NULL),
           if(policy_exp_date IS NULL, 'BAD_EXP_DATE', NULL),
           if(wprem IS NULL, 'NO_PREMIUM', NULL),
           if(top NOT IN ('MONO', 'PKG'), 'BAD_TYPE', NULL),
           if(i_occs = 1 AND clm_status_raw NOT IN ('OPEN', 'CLSD', 'REOP'), 'BAD_STATUS', NULL),
           if(is_gl AND prem > wprem * 1.001, 'EARNED_GT_WRITTEN', NULL)
       ], 'string_agg', ';') AS reasons
FROM enriched_rows
