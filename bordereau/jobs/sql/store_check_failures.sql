-- uses: failed_cells
SELECT layer, column_name, kind, severity, policy_id, claim_id, value AS bad_value
FROM failed_cells
WHERE layer IN ('staged', 'fact')
