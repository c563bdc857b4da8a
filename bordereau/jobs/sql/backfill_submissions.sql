-- uses: quarterly_feed as raw_rows, standard_staging as staged_rows, fact_rows
SELECT * EXCLUDE (record_id, delivery_id) FROM fact_rows
