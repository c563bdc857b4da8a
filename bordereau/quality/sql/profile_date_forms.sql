-- uses: main_feed as raw_rows, date_readings
WITH cells AS (
    SELECT column_name, text, if(column_name IN ('eff_dt', 'exp_dt'), policy_day, claim_day) AS day
    FROM (FROM raw_rows
          UNPIVOT INCLUDE NULLS (text FOR column_name IN (eff_dt, exp_dt, acc_dt, rpt_dt)))
    LEFT JOIN date_readings USING (text)
)
SELECT column_name,
       text.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Za-z]', 'A', 'g') AS shape,
       count(*) AS row_count, count(day) AS parsed_count,
       min(day) AS first_date, max(day) AS last_date
FROM cells
GROUP BY ALL
