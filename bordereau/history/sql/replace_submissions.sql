-- uses: delivered_records as raw_rows, standard_staging as staged_rows, fact_rows, replacements
SELECT * FROM fact_rows WHERE delivery_id IN (SELECT current_delivery_id FROM replacements)
