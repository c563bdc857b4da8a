-- uses: settings_builds as builds, gated_reports
SELECT build AS run_name, * EXCLUDE (build) FROM gated_reports
