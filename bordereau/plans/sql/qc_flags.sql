-- uses: main_rows
SELECT policy_id, claim_id, policy_eff_date, wprem, qc_flag FROM main_rows WHERE is_gl
