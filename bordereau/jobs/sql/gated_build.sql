-- uses: failed_cells
WITH layers(position, layer, checks) AS (
    VALUES (1, 'lookups', 19), (2, 'staged', 12), (3, 'gl', 3), (4, 'policies', 10),
           (5, 'claims', 3), (6, 'sol', 1), (7, 'flags', 0), (8, 'fact', 20)
), attempts(attempt) AS (
    VALUES (1), (2)
), portfolio AS (
    SELECT attempt, unnest([
               sum(prem) > 0
                   AND ifnull(sum(tl_inc_indem), 0) NOT BETWEEN 0.2 * sum(prem) AND 2 * sum(prem),
               20 * count(*) FILTER (tl_inc_indem < 0) > count(claim_id),
               count(claim_id) FILTER (ifnull(wprem, 0) = 0) > 0
           ]) AS warns
    FROM attempts JOIN screened_rows ON is_gl AND (attempt = 1 OR reasons IS NULL)
    GROUP BY attempt
), failed AS (
    SELECT DISTINCT attempt, layer, severity, column_name, kind
    FROM attempts JOIN failed_cells ON attempt = 1 OR reasons IS NULL
    UNION ALL
    SELECT attempt, 'fact', 'warn', '*', 'portfolio' FROM portfolio WHERE warns
), tallies AS (
    SELECT attempt, position, layer, checks,
           count(*) FILTER (severity = 'warn')::INT AS warned,
           count(*) FILTER (severity = 'error')::INT AS erred
    FROM (FROM attempts, layers) LEFT JOIN failed USING (attempt, layer)
    GROUP BY ALL
)
SELECT attempt, layer, checks,
       if(skipped, NULL, warned) AS warnings,
       if(skipped, NULL, erred) AS errors,
       CASE WHEN skipped THEN 'skipped' WHEN erred > 0 THEN 'error'
            WHEN warned > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, position > min(position) FILTER (erred > 0) OVER (PARTITION BY attempt) AS skipped
      FROM tallies)
