-- uses: standard_build
SELECT * REPLACE ('branch' AS set_name) FROM standard_build
