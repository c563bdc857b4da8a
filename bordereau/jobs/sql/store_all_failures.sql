-- uses: branch_build as builds, build_violations
SELECT layer, column_name, kind, severity, policy_id, claim_id, lookup_code, bad_value, measure
FROM build_violations JOIN all_checks USING (layer, column_name, kind)
