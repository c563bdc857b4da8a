-- uses: build_gl_fact as fact, metric_inputs
SELECT time_dimension, grain, date_trunc(grain, day)::DATE AS period_start,
       cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs UNPIVOT INCLUDE NULLS (
         day FOR time_dimension IN (eval_date, policy_eff_date, policy_exp_date, status_date)),
     (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) grains(grain)
GROUP BY time_dimension, grain, period_start
