-- uses: main_feed as raw_rows, standard_staging as staged_rows
SELECT * EXCLUDE (record_id, delivery_id, p_ulae_raw, i_ulae_raw, exp_base, expo, wexpo)
FROM staged_rows
