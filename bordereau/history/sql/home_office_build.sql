-- uses: standard_build
SELECT * REPLACE ('home_office' AS set_name) FROM standard_build
