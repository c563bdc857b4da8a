-- The 68 checks with their standard severity and the number of their gate.
-- uses: column_checks
WITH lookups(layer, key, value, coded) AS (
    VALUES ('asl_to_subline', 'asl_normalized', 'subline', 'subline'),
           ('asl_to_coverage', 'asl_normalized', 'coverage_trigger', 'coverage_trigger'),
           ('claim_status_codes', 'raw_status', 'status_code', 'status_code'),
           ('policy_size_bands', 'band', 'band_min', 'band'),
           ('size_of_loss_bands', 'band', 'band_min', NULL)
), lookup_checks AS (
    SELECT layer, unnest([key, value, key, coded]) AS column_name,
           unnest(['not_null', 'not_null', 'unique', 'accepted_values']) AS kind
    FROM lookups
)
SELECT *, list_position(['staged', 'gl', 'policies', 'claims', 'sol', 'fact'], layer) AS gate
FROM column_checks
UNION ALL
SELECT *, 'error', 0 FROM lookup_checks WHERE column_name IS NOT NULL
UNION ALL
SELECT 'portfolio', '*',
       unnest(['reconcile_premium', 'check_loss_ratio', 'check_negative_incurred',
               'check_orphan_claims']),
       unnest(['error', 'warn', 'warn', 'warn']), 6
