-- uses: union_carriers as staged_rows, fact_rows
SELECT * FROM fact_rows
