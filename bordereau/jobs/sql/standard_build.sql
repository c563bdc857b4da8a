-- A build of all rows with the standard lookups and settings.
-- Where a build lists its errors, all other checks are warnings.
SELECT '' AS build, NULL::VARCHAR AS set_name, false AS screened,
       ['171', '172', '181', '182'] AS lines, NULL::VARCHAR[] AS errors,
       0.2 AS min_ratio, 2.0 AS max_ratio, 0.05 AS max_negative
