-- uses: standard_build
SELECT * REPLACE ('wide' AS build, lines || ['170', '173'] AS lines,
                  ['portfolio.*.reconcile_premium', 'fact.prem.expression'] AS errors)
FROM standard_build
UNION ALL
SELECT * REPLACE ('early' AS build, ['portfolio.*.reconcile_premium', 'fact.prem.expression',
                                     'policies.prem.expression'] AS errors)
FROM standard_build
UNION ALL
SELECT * REPLACE ('products' AS build, ['181', '182'] AS lines,
                  ['portfolio.*.reconcile_premium'] AS errors,
                  0.6 AS min_ratio, 1.5 AS max_ratio, 0.01 AS max_negative)
FROM standard_build
