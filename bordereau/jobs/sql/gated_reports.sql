-- Every check's outcome in each of the builds, where an error skips the later gates.
-- uses: build_violations
WITH counts AS (
    SELECT build, layer, column_name, kind,
           if(kind IN ('accepted_values', 'unique'), count(DISTINCT bad_value), count(*)) AS n
    FROM build_violations GROUP BY build, layer, column_name, kind
), graded AS (
    SELECT build, gate, layer, column_name, kind, ifnull(n, 0) AS found,
           CASE WHEN errors IS NULL THEN severity
                WHEN list_contains(errors, concat_ws('.', layer, column_name, kind)) THEN 'error'
                ELSE 'warn' END AS grade,
           gate > min(gate) FILTER (found > 0 AND grade = 'error') OVER (PARTITION BY build)
               AS skipped
    FROM (FROM builds, all_checks) LEFT JOIN counts USING (build, layer, column_name, kind)
), facts AS (
    SELECT build, count(*) AS n FROM build_layers WHERE layer = 'fact' GROUP BY build
)
SELECT build, layer, column_name, kind, grade AS severity,
       if(skipped, NULL, found) AS failures,
       CASE WHEN skipped THEN 'skipped' WHEN found = 0 THEN 'pass' ELSE grade END AS status,
       if(bool_or(skipped) OVER (PARTITION BY build), NULL, ifnull(n, 0)) AS fact_rows
FROM graded LEFT JOIN facts USING (build)
