-- uses: main_rows
SELECT policy_id, policy_eff_date, policy_exp_date, wprem, prem FROM main_rows
