-- The rows of raw_rows, which are in the standard layout, in staged form.
-- uses: date_readings
SELECT record_id, delivery_id, carrier_code,
       carrier_code || strftime(eval_date, '_%Y%m%d') AS submission_id,
       eval_date,
       pol_nbr AS policy_id,
       nullif(claim_nbr, 'NULL') AS claim_id,
       NULL::VARCHAR AS location_id,
       NULL::VARCHAR AS claimant_id,
       list_filter([insrd_st.trim(' ').upper()],
                   lambda code: code NOT IN ('', 'NAN', 'NONE', 'NULL'))[1] AS state,
       lpad(insrd_zip::VARCHAR, 5, '0') AS zip_cd,
       replace(asl::VARCHAR, '.', '') AS asl_normalized,
       lpad(class_cd::VARCHAR, 5, '0') AS class_cd,
       (SELECT policy_day FROM date_readings WHERE text = eff_dt) AS policy_eff_date,
       (SELECT policy_day FROM date_readings WHERE text = exp_dt) AS policy_exp_date,
       (SELECT claim_day FROM date_readings WHERE text = acc_dt) AS acc_date,
       (SELECT claim_day FROM date_readings WHERE text = rpt_dt) AS rpt_date,
       pol_type.trim(' ').upper() AS top,
       upper(trim(nullif(clm_status, 'NULL'), ' ')) AS clm_status_raw,
       nullif(loss_type, 'NULL') AS tol,
       wrt_prem::BIGINT AS wprem,
       COLUMNS(['pd_indem', 'case_rsv', 'recovery_amt'])::DECIMAL(38, 2),
       pd_alae::DECIMAL(38, 2) AS p_alae_raw,
       total_alae::DECIMAL(38, 2) AS i_alae_raw,
       NULL::DECIMAL(38, 2) AS p_ulae_raw,
       NULL::DECIMAL(38, 2) AS i_ulae_raw,
       NULL::VARCHAR AS exp_base,
       NULL::DECIMAL(38, 0) AS expo,
       NULL::DECIMAL(38, 0) AS wexpo
FROM raw_rows
