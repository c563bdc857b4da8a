-- The outcome of every column check on the feed's layers.
-- uses: failed_cells
SELECT c.layer, c.column_name, c.kind, c.severity,
       if(c.kind = 'accepted_values', count(DISTINCT value), count(f.kind)) AS failures,
       if(failures = 0, 'pass', c.severity) AS status
FROM column_checks c LEFT JOIN failed_cells f USING (layer, column_name, kind)
GROUP BY c.layer, c.column_name, c.kind, c.severity
