-- uses: build_gl_fact
WITH days AS (
    SELECT day::DATE AS date_day
    FROM generate_series(DATE '2015-12-31', DATE '2026-01-30', INTERVAL 1 DAY) series(day)
), covered AS (
    SELECT sub, date_day, policy_id
    FROM days JOIN build_gl_fact ON date_day >= policy_eff_date AND date_day < policy_exp_date
)
SELECT sub, date_day, count(DISTINCT policy_id) AS policy_count
FROM (FROM days, (VALUES ('GL-PO'), ('GL-PC')) sublines(sub))
LEFT JOIN covered USING (sub, date_day)
GROUP BY ALL
