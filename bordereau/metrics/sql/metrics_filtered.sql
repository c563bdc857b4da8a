-- uses: build_gl_fact as fact, metric_inputs
SELECT st, class, policy_size_band,
       cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs
WHERE st IN ('CA', 'NY', 'TX') AND cov = 'OCC' AND year BETWEEN 2023 AND 2025
GROUP BY st, class, policy_size_band
