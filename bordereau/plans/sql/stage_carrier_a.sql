SELECT 'CARRIER_A' AS carrier_code,
       'CARRIER_A_20251231' AS submission_id,
       DATE '2025-12-31' AS eval_date,
       policy_no::VARCHAR AS policy_id,
       claim_no::VARCHAR AS claim_id,
       location_no::VARCHAR AS location_id,
       claimant_no::VARCHAR AS claimant_id,
       list_filter([risk_state.trim(' ').upper()],
                   lambda code: code NOT IN ('', 'NAN', 'NONE', 'NULL'))[1] AS state,
       lpad(regexp_extract_all(trim(postal_code, ' '), '^\d+')[1], 5, '0') AS zip_cd,
       replace(stmt_line, '.', '') AS asl_normalized,
       lpad(regexp_extract_all(trim(class_code, ' '), '^\d+')[1], 5, '0') AS class_cd,
       inception_date AS policy_eff_date,
       expiry_date AS policy_exp_date,
       loss_date AS acc_date,
       reported_at::DATE AS rpt_date,
       policy_form.trim(' ').upper() AS top,
       upper(trim(nullif(file_status, 'NULL'), ' ')) AS clm_status_raw,
       nullif(loss_cause, 'NULL') AS tol,
       round(premium_amt)::BIGINT AS wprem,
       paid_loss::DECIMAL(38, 2) AS pd_indem,
       loss_reserve::DECIMAL(38, 2) AS case_rsv,
       recovered::DECIMAL(38, 2) AS recovery_amt,
       alae_paid::DECIMAL(38, 2) AS p_alae_raw,
       alae_incurred::DECIMAL(38, 2) AS i_alae_raw,
       ulae_paid::DECIMAL(38, 2) AS p_ulae_raw,
       ulae_incurred::DECIMAL(38, 2) AS i_ulae_raw,
       exposure_basis AS exp_base,
       earned_units::DECIMAL(38, 0) AS expo,
       written_units::DECIMAL(38, 0) AS wexpo
FROM carrier_a_feed
