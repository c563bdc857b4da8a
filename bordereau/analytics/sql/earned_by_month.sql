-- uses: month_end_valuations
WITH grid AS (
    SELECT sub, last_day(month::DATE) AS month_end
    FROM (VALUES ('GL-PO'), ('GL-PC')) sublines(sub),
         generate_series(DATE '2015-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month)
), totals AS (
    SELECT sub, month_end,
           sum(if(last_day(policy_eff_date) = month_end, wprem, 0))::BIGINT AS written_in_month,
           ifnull(sum(earned), 0) AS earned_to_date,
           sum(if(policy_eff_date <= month_end, wprem - earned, 0)) AS unearned
    FROM grid LEFT JOIN month_end_valuations USING (sub, month_end)
    GROUP BY sub, month_end
)
SELECT sub, month_end, written_in_month,
       earned_to_date - lag(earned_to_date) OVER (PARTITION BY sub ORDER BY month_end)
           AS earned_in_month,
       earned_to_date, unearned
FROM totals
QUALIFY earned_in_month IS NOT NULL
