-- uses: build_gl_fact
WITH terms AS (
    SELECT DISTINCT policy_id, policy_eff_date AS starts, policy_exp_date AS ends
    FROM build_gl_fact WHERE policy_id IS NOT NULL AND policy_eff_date < policy_exp_date
), expired AS (
    SELECT ends, EXISTS (FROM terms later
                         WHERE later.policy_id = term.policy_id AND later.starts > term.starts
                           AND abs(later.starts - term.ends) <= 30) AS renewed
    FROM terms term WHERE ends <= DATE '2025-12-31'
)
SELECT date_trunc('month', ends)::DATE AS expiry_month, count(*) AS expiring_terms,
       count(*) FILTER (renewed) AS renewed_terms, renewed_terms / expiring_terms AS retention
FROM expired
GROUP BY expiry_month
