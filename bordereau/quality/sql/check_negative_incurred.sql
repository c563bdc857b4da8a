-- uses: build_gl_fact
SELECT count(*) FILTER (tl_inc_indem < 0) AS neg_count,
       count(claim_id) AS total_claims,
       100 * neg_count / nullif(total_claims, 0) AS neg_pct,
       if(neg_pct > 5, 'warn', 'pass') AS status
FROM build_gl_fact
