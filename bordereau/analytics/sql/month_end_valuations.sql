-- Every fact row that has a premium and a term, valued at every month end from December 2015.
-- uses: main_rows
SELECT sub, st, wprem, policy_eff_date, last_day(month::DATE) AS month_end,
       (sign(wprem) * ((abs(wprem::HUGEINT) * least(greatest(month_end - policy_eff_date, 0), term)
                        * 2000 + term) // (2 * term)))::DECIMAL(34, 0) * 0.001 AS earned
FROM main_rows,
     generate_series(DATE '2015-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month)
WHERE is_gl AND prem IS NOT NULL
