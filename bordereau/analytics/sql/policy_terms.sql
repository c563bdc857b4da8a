-- uses: build_gl_fact
SELECT policy_id, policy_eff_date, policy_exp_date, sub, cov,
       min(st) AS st, min(class) AS class, min(top) AS top, count(*) AS row_count,
       ifnull(sum(wprem), 0)::BIGINT AS reported_premium,
       ifnull(sum(DISTINCT wprem), 0)::BIGINT AS term_premium,
       count(DISTINCT claim_id) AS claim_count,
       ifnull(sum(tl_inc_indem), 0)::BIGINT AS incurred
FROM build_gl_fact
WHERE policy_id IS NOT NULL AND policy_eff_date IS NOT NULL AND policy_exp_date IS NOT NULL
GROUP BY ALL
