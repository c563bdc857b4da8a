-- uses: multi_carrier_fact as fact, metric_inputs
SELECT dimension, value, cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs UNPIVOT INCLUDE NULLS (
    value FOR dimension IN (carrier_code, policy_size_band, st, sub, class, cov, sol, claim_status))
GROUP BY dimension, value
