-- One row for each row of the main feed and column check that it fails.
-- uses: main_rows, screened_rows, column_checks
WITH accepted(column_name, pattern) AS (
    VALUES ('carrier_code', 'CARRIER_B'), ('top', 'MONO|PKG'), ('clm_status_raw', 'OPEN|CLSD|REOP'),
           ('asl_normalized', '171|172|181|182'), ('sub', 'GL-PO|GL-PC'), ('cov', 'OCC|CM'),
           ('policy_size_band', 'MICRO|SMALL|MEDIUM|LARGE|JUMBO'), ('sol', '[0-9]|10|11'),
           ('qtr', '[1-4]'), ('acc_qtr', '[1-4]'), ('rep_qtr', '[1-4]'),
           ('claim_status', 'O|C|R'), ('i_occs', '1'), ('p_occs', '1')
), texts AS (
    SELECT struct_pack(policy_id, claim_id, is_gl, reasons, wprem, prem) AS source,
           COLUMNS(*)::VARCHAR
    FROM screened_rows
), cells AS (
    SELECT source.*, column_name, value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
)
SELECT layer, column_name, kind, severity, policy_id, claim_id, value, reasons
FROM cells JOIN column_checks USING (column_name) LEFT JOIN accepted USING (column_name)
WHERE (is_gl OR layer = 'staged')
  AND (claim_id IS NOT NULL OR column_name != 'clm_status_raw')
  AND CASE kind WHEN 'not_null' THEN value IS NULL
                WHEN 'accepted_values' THEN NOT regexp_full_match(value, pattern)
                ELSE if(column_name = 'wprem', wprem < 0, prem > wprem * 1.001) END
