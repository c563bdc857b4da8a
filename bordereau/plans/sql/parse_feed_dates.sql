-- uses: stage_feed
SELECT policy_id, policy_eff_date, policy_exp_date, acc_date, rpt_date FROM stage_feed
