-- The checks on the columns of the feed's layers.
WITH listed(layer, kind, column_names) AS (
    VALUES ('staged', 'not_null', ['carrier_code', 'submission_id', 'eval_date', 'policy_id',
                                   'asl_normalized', 'policy_eff_date', 'policy_exp_date',
                                   'wprem']),
           ('staged', 'accepted_values', ['carrier_code', 'top', 'clm_status_raw']),
           ('staged', 'expression', ['wprem']),
           ('gl', 'not_null', ['policy_id', 'wprem']),
           ('gl', 'accepted_values', ['asl_normalized']),
           ('policies', 'not_null', ['policy_id', 'year', 'qtr']),
           ('policies', 'accepted_values', ['sub', 'cov', 'policy_size_band',
                                            'qtr', 'acc_qtr', 'rep_qtr']),
           ('policies', 'expression', ['prem']),
           ('claims', 'accepted_values', ['claim_status', 'i_occs', 'p_occs']),
           ('sol', 'accepted_values', ['sol']),
           ('fact', 'not_null', ['carrier_code', 'submission_id', 'eval_date', 'policy_id',
                                 'policy_eff_date', 'policy_exp_date', 'st', 'sub', 'cov',
                                 'wprem']),
           ('fact', 'accepted_values', ['policy_size_band', 'sub', 'cov', 'sol', 'claim_status']),
           ('fact', 'expression', ['prem'])
)
SELECT layer, column_name, kind,
       if(column_name = 'st' OR (kind = 'expression' AND layer != 'fact'), 'warn', 'error')
           AS severity
FROM (SELECT layer, kind, unnest(column_names) AS column_name FROM listed)
