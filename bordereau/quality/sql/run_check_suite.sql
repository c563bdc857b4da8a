-- uses: all_checks, column_report, reconcile_premium
-- uses: check_loss_ratio, check_negative_incurred, check_orphan_claims
WITH portfolio(kind, severity, failures) AS (
    SELECT 'reconcile_premium', 'error', count(*) FROM reconcile_premium WHERE status != 'pass'
    UNION ALL
    SELECT 'check_loss_ratio', 'warn', count(*) FROM check_loss_ratio WHERE status != 'pass'
    UNION ALL
    SELECT 'check_negative_incurred', 'warn', count(*)
    FROM check_negative_incurred WHERE status != 'pass'
    UNION ALL
    SELECT 'check_orphan_claims', 'warn', count(*) FROM check_orphan_claims
)
SELECT * FROM column_report
UNION ALL
SELECT * EXCLUDE (gate), 0, 'pass' FROM all_checks WHERE gate = 0
UNION ALL
SELECT 'portfolio', '*', *, if(failures = 0, 'pass', severity) FROM portfolio
