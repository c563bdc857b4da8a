-- uses: union_carriers
SELECT carrier_code, column_name, value, count(*) AS n
FROM union_carriers UNPIVOT (value FOR column_name IN (top, clm_status_raw))
WHERE if(column_name = 'top', value NOT IN ('MONO', 'PKG'),
         claim_id IS NOT NULL AND value NOT IN ('OPEN', 'CLSD', 'REOP'))
GROUP BY ALL
