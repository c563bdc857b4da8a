-- uses: lookup_set_builds as builds, gated_reports
SELECT build AS set_name, * EXCLUDE (build) FROM gated_reports
