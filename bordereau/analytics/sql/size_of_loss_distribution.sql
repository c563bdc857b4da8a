-- uses: build_gl_fact
WITH sized AS (
    FROM build_gl_fact WHERE sol IS NOT NULL
), bands AS (
    SELECT sub, sol, count(*) AS claim_rows, sum(tl_inc_indem)::BIGINT AS incurred,
           sum(i_alae)::BIGINT AS incurred_alae,
           [0, 5000, 10000, 25000, 50000, 100000, 250000, 500000, 1000000, 2000000, 3000000,
            999999999999][sol::INT + 1] AS band_top
    FROM sized GROUP BY sub, sol
)
SELECT sub, bands.sol, claim_rows, incurred, incurred_alae,
       avg((sized.sol::INT <= bands.sol::INT)::INT) AS cumulative_share,
       band_top, avg(least(tl_inc_indem, band_top)) AS limited_average
FROM bands JOIN sized USING (sub)
GROUP BY ALL
