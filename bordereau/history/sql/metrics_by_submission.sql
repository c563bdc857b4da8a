-- uses: replace_submissions as fact, metric_inputs
SELECT carrier_code, eval_date, submission_id,
       cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs
GROUP BY carrier_code, eval_date, submission_id
