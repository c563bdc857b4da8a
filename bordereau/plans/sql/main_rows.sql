-- Every row of the main feed with all staged and derived values.
-- uses: main_feed as raw_rows, standard_staging as staged_rows, enriched_rows
SELECT * FROM enriched_rows
