-- uses: examined_lines
SELECT file_name, f[1] AS pol_nbr, f[2] AS insrd_name, f[3] AS insrd_addr_1, f[4] AS insrd_city,
       f[5] AS insrd_st, try_cast(f[6] AS DECIMAL(38, 0)) AS insrd_zip,
       f[7] AS eff_dt, f[8] AS exp_dt,
       try_cast(f[9] AS DECIMAL(38, 1)) AS asl,
       try_cast(f[10] AS DECIMAL(38, 0)) AS class_cd,
       try_cast(f[11] AS DECIMAL(38, 0)) AS wrt_prem,
       f[12] AS ern_prem, f[13] AS pol_type, f[14] AS claim_nbr, f[15] AS acc_dt, f[16] AS rpt_dt,
       f[17] AS clm_status, f[18] AS loss_type,
       try_cast(f[19] AS DECIMAL(38, 1)) AS pd_indem,
       try_cast(f[20] AS DECIMAL(38, 1)) AS case_rsv,
       try_cast(f[21] AS DECIMAL(38, 1)) AS pd_alae,
       try_cast(f[22] AS DECIMAL(38, 1)) AS total_alae,
       try_cast(f[23] AS DECIMAL(38, 1)) AS recovery_amt
FROM examined_lines
WHERE reason IS NULL
