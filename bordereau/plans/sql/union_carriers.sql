-- uses: main_feed as raw_rows, standard_staging, stage_carrier_a
SELECT * EXCLUDE (record_id, delivery_id) FROM standard_staging
UNION ALL BY NAME
SELECT * FROM stage_carrier_a
