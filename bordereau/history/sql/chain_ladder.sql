-- uses: loss_triangle
WITH factors AS (
    SELECT carrier_code, young.dev_months AS age,
           if(least(sum(young.incurred), sum(older.incurred)) > 0,
              sum(older.incurred) / sum(young.incurred), 1) AS factor
    FROM loss_triangle young JOIN loss_triangle older USING (carrier_code, acc_year)
    WHERE older.dev_months = young.dev_months + 12
    GROUP BY ALL
), latest AS (
    FROM loss_triangle
    QUALIFY dev_months = max(dev_months) OVER (PARTITION BY carrier_code, acc_year)
)
SELECT latest.carrier_code, acc_year, dev_months, paid AS latest_paid, incurred AS latest_incurred,
       ifnull(product(factor), 1) AS to_ultimate, incurred * to_ultimate AS ultimate
FROM latest LEFT JOIN factors ON factors.carrier_code = latest.carrier_code AND age >= dev_months
GROUP BY latest.carrier_code, acc_year, dev_months, paid, incurred
