-- uses: main_rows
WITH groups AS (
    SELECT sub, cov, acc_year, count(*) AS claim_rows,
           count(*) FILTER (rpt_date < acc_date) AS negative_lags,
           count(*) FILTER (rpt_date > DATE '2025-12-31') AS after_eval,
           list_sort(list((rpt_date - acc_date)::INT) FILTER (rpt_date >= acc_date)) AS lags
    FROM main_rows
    WHERE is_gl AND claim_id IS NOT NULL AND acc_date IS NOT NULL AND rpt_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), list_avg(lags) AS mean_lag, lags[ceil(0.5 * len(lags))::INT] AS median_lag,
       lags[ceil(0.9 * len(lags))::INT] AS p90_lag, lags[-1] AS max_lag
FROM groups
