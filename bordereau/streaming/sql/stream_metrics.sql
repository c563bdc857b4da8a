-- uses: build_gl_fact as fact, metric_inputs
SELECT st, sub, year, cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs
GROUP BY st, sub, year
