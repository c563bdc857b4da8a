-- uses: arrived_rows as raw_rows, standard_staging
SELECT carrier_code, record_id AS hour_start, count(*) AS row_count,
       count(*) FILTER (policy_eff_date IS NULL OR policy_exp_date IS NULL) AS bad_dates,
       count(*) FILTER (policy_id IS NULL OR asl_normalized IS NULL) AS missing_keys,
       count(*) FILTER (ifnull(wprem, -1) < 0) AS bad_premiums,
       count(*) FILTER (state IS NULL) AS missing_states,
       greatest(bad_dates, missing_keys, bad_premiums) > 0 AS alert
FROM standard_staging
GROUP BY carrier_code, hour_start
