-- uses: replace_submissions, home_office_build as builds, build_layers
WITH rebuilt AS (
    SELECT *, ['MISSING_STATE', 'MISSING_YEAR', 'MISSING_CLASS', 'EARNED_GT_WRITTEN',
               'NEGATIVE_INCURRED', 'LOSS_BEFORE_INCEPTION', 'CLAIM_BEFORE_INCEPTION',
               'STATUS_DATE_PROXY', 'LOSS_ON_ZERO_PREM'] AS flags,
           count(*) OVER (PARTITION BY record_id) AS copies
    FROM build_layers WHERE layer = 'fact'
), proposed AS (
    SELECT record_id, max(copies) OVER (PARTITION BY delivery_id) = 1 AS restated,
           [sub, cov, policy_size_band, claim_status, sol, list_aggregate([
               flag FOR flag IN flags IF CASE flag
                   WHEN 'LOSS_BEFORE_INCEPTION' THEN cov = 'OCC' AND acc_date < policy_eff_date
                   WHEN 'CLAIM_BEFORE_INCEPTION' THEN cov = 'CM' AND rpt_date < policy_eff_date
                   ELSE contains(qc_flag, flag) END
           ], 'string_agg', ';')] AS new_values
    FROM rebuilt
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), cells AS (
    SELECT carrier_code, eval_date,
           unnest(['sub', 'cov', 'policy_size_band', 'claim_status', 'sol', 'qc_flag'])
               AS column_name,
           unnest([sub, cov, policy_size_band, claim_status, sol, qc_flag]) AS old_value,
           unnest(new_values) AS proposal, restated, wprem, tl_inc_indem
    FROM replace_submissions JOIN proposed USING (record_id)
)
SELECT carrier_code, eval_date, column_name, old_value,
       if(restated, proposal, old_value) AS new_value, restated, count(*) AS row_count,
       sum(ifnull(wprem, 0))::BIGINT AS written_premium,
       sum(ifnull(tl_inc_indem, 0))::BIGINT AS incurred
FROM cells GROUP BY ALL
