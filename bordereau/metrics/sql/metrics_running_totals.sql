-- uses: build_gl_fact
WITH aged AS (
    SELECT st, month::DATE AS month_start, ifnull(wprem, 0) AS amount,
           datediff('month', policy_eff_date, month::DATE) AS age
    FROM build_gl_fact,
         generate_series(DATE '2016-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month)
)
SELECT st, month_start,
       sum(if(age = 0, amount, 0))::BIGINT AS written_premium,
       sum(if(age BETWEEN 0 AND month(month_start) - 1, amount, 0))::BIGINT AS year_to_date,
       sum(if(age BETWEEN 0 AND 11, amount, 0))::BIGINT AS trailing_year,
       sum(if(age = 12, amount, 0))::BIGINT AS prior_year,
       if(prior_year > 0, (written_premium - prior_year) / prior_year, NULL) AS growth
FROM aged
GROUP BY st, month_start
