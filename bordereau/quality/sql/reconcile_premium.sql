-- uses: build_gl_fact
WITH totals(src_wprem, mart_wprem) AS (
    SELECT (SELECT sum(ifnull(wrt_prem, 0))::BIGINT FROM carrier_b_feed
            WHERE asl IN (17.1, 17.2, 18.1, 18.2)),
           (SELECT sum(ifnull(wprem, 0))::BIGINT FROM build_gl_fact)
)
SELECT *, if(src_wprem = 0, NULL, abs(mart_wprem - src_wprem) / src_wprem) AS diff_pct,
       if(diff_pct >= 0.001, 'error', 'pass') AS status,
       if(status = 'error', 'WPREM_RECONCILIATION_FAILED', NULL) AS failure_reason
FROM totals
