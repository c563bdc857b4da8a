-- uses: multi_carrier_fact as fact, metric_inputs
SELECT grouping(carrier_code, st, sub, cov, year)::INT AS level, carrier_code, st, sub, cov, year,
       cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs
GROUP BY CUBE (carrier_code, st, sub, cov, year)
HAVING count(*) > 0
