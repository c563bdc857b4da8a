-- Each CSV line after the first with its fields and, if it is rejected, the reason.
WITH layout AS (
    SELECT ['pol_nbr', 'insrd_name', 'insrd_addr_1', 'insrd_city', 'insrd_st', 'insrd_zip',
            'eff_dt', 'exp_dt', 'asl', 'class_cd', 'wrt_prem', 'ern_prem', 'pol_type', 'claim_nbr',
            'acc_dt', 'rpt_dt', 'clm_status', 'loss_type', 'pd_indem', 'case_rsv', 'pd_alae',
            'total_alae', 'recovery_amt'] AS names
), split AS (
    SELECT file_name, line_no, names,
           file_name IN (SELECT file_name FROM carrier_c_lines
                         WHERE line_no = 1 AND line_text = array_to_string(names, ',')) AS headed,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){23}') AS well_formed,
           regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1) AS cells
    FROM carrier_c_lines, layout
    WHERE line_no != 1
), unquoted AS (
    SELECT *, [nullif(nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), ''), 'NULL')
               FOR c IN cells] AS f
    FROM split
), examined AS (
    SELECT *, [names[i] FOR i IN [6, 9, 10, 11, 19, 20, 21, 22, 23]
               IF NOT regexp_full_match(f[i], '-?\d+(\.\d+)?') OR (f[i] IS NOT NULL AND if(
                   i IN (6, 10, 11), try_cast(f[i] AS DECIMAL(38, 0)) IS NULL,
                   try_cast(f[i] AS DECIMAL(38, 1)) IS NULL))][1] AS first_bad
    FROM unquoted
)
SELECT file_name, line_no, f,
       CASE WHEN NOT headed THEN 'BAD_HEADER'
            WHEN NOT well_formed THEN 'BAD_SHAPE'
            WHEN first_bad IS NOT NULL THEN 'BAD_NUMBER' END AS reason,
       if(reason = 'BAD_NUMBER', first_bad, NULL) AS bad_column
FROM examined
