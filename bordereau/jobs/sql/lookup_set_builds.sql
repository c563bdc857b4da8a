-- uses: standard_build
SELECT standard_build.* REPLACE (name AS build, name AS set_name, true AS screened)
FROM standard_build, (SELECT DISTINCT set_name AS name FROM own_lookups)
