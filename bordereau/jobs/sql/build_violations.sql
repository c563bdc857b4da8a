-- One row for each of the builds, each check and each row that violates it.
-- uses: main_rows, build_layers, all_checks
WITH standard(lookup, column_names, accepted) AS (
    VALUES (NULL, ['carrier_code'], ['CARRIER_B']), (NULL, ['top'], ['MONO', 'PKG']),
           (NULL, ['clm_status_raw'], ['OPEN', 'CLSD', 'REOP']), (NULL, ['asl_normalized'], NULL),
           (NULL, ['qtr', 'acc_qtr', 'rep_qtr'], ['1', '2', '3', '4']),
           (NULL, ['i_occs', 'p_occs'], ['1']),
           ('asl_to_subline', ['subline', 'sub'], ['GL-PO', 'GL-PC']),
           ('asl_to_coverage', ['coverage_trigger', 'cov'], ['OCC', 'CM']),
           ('claim_status_codes', ['status_code', 'claim_status'], ['O', 'C', 'R']),
           ('policy_size_bands', ['band', 'policy_size_band'],
            ['MICRO', 'SMALL', 'MEDIUM', 'LARGE', 'JUMBO']),
           ('size_of_loss_bands', ['sol'], range(12)::VARCHAR[])
), vocabularies AS (
    SELECT build, unnest(column_names) AS column_name, coalesce(own, accepted, lines) AS accepted
    FROM (FROM builds, standard)
    LEFT JOIN (SELECT set_name, lookup, list(value) AS own FROM own_accepted GROUP BY ALL)
        USING (set_name, lookup)
), texts AS (
    SELECT struct_pack(build, layer, policy_id, claim_id, wprem, prem) AS source,
           COLUMNS(['carrier_code', 'submission_id', 'eval_date', 'policy_id', 'asl_normalized',
                    'policy_eff_date', 'policy_exp_date', 'wprem', 'prem', 'top', 'clm_status_raw',
                    'st', 'year', 'qtr', 'acc_qtr', 'rep_qtr', 'sub', 'cov', 'policy_size_band',
                    'claim_status', 'i_occs', 'p_occs', 'sol'])::VARCHAR
    FROM build_layers
), cells AS (
    SELECT source.*, column_name, value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
    UNION ALL BY NAME
    SELECT build, layer, column_name, code AS lookup_code, listings,
           CASE WHEN column_name IN ('asl_normalized', 'raw_status', 'band') THEN code
                WHEN column_name = 'band_min' THEN band_min::VARCHAR ELSE mapped_code END AS value
    FROM (SELECT *, count(code) OVER (PARTITION BY build, lookup, code) AS listings
          FROM lookups_in_use)
    JOIN (SELECT DISTINCT layer, column_name FROM all_checks WHERE gate = 0) ON layer = lookup
), figures AS (
    SELECT build,
           sum(ifnull(wprem, 0)) FILTER (layer = 'gl') AS src,
           sum(ifnull(wprem, 0)) FILTER (layer = 'fact') AS mart,
           sum(ifnull(prem, 0)) FILTER (layer = 'fact') AS earned,
           sum(ifnull(tl_inc_indem, 0)) FILTER (layer = 'fact') AS incurred,
           count(claim_id) FILTER (layer = 'fact') AS claims,
           count(claim_id) FILTER (layer = 'fact' AND tl_inc_indem < 0) AS negative
    FROM build_layers GROUP BY build
), measures AS (
    SELECT build,
           unnest(['reconcile_premium', 'check_loss_ratio', 'check_negative_incurred']) AS kind,
           unnest([abs(mart - src) / src, incurred / earned, 100 * negative / claims]) AS measure,
           unnest([src > 0 AND 1000 * abs(mart - src) >= src,
                   earned > 0 AND incurred NOT BETWEEN min_ratio * earned AND max_ratio * earned,
                   negative > max_negative * claims]) AS failed
    FROM figures JOIN builds USING (build)
)
SELECT build, layer, column_name, kind, policy_id, claim_id, lookup_code, value AS bad_value
FROM cells JOIN all_checks USING (layer, column_name)
LEFT JOIN vocabularies USING (build, column_name)
WHERE (claim_id IS NOT NULL OR column_name != 'clm_status_raw')
  AND CASE kind WHEN 'not_null' THEN value IS NULL
                WHEN 'unique' THEN listings > 1
                WHEN 'accepted_values' THEN NOT list_contains(accepted, value)
                ELSE if(column_name = 'wprem', wprem < 0, prem > wprem * 1.001) END
UNION ALL BY NAME
SELECT build, 'portfolio' AS layer, '*' AS column_name, 'check_orphan_claims' AS kind,
       policy_id, claim_id, wprem::VARCHAR AS bad_value
FROM build_layers b WHERE b.layer = 'fact' AND claim_id IS NOT NULL AND ifnull(wprem, 0) = 0
UNION ALL BY NAME
SELECT build, 'portfolio' AS layer, '*' AS column_name, kind, measure FROM measures WHERE failed
