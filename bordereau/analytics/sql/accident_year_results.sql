-- uses: month_end_valuations
WITH year_ends AS (
    SELECT st, year(month_end) AS calendar_year,
           sum(earned) - lag(sum(earned)) OVER (PARTITION BY st ORDER BY year(month_end)) AS earned
    FROM month_end_valuations WHERE month(month_end) = 12 GROUP BY st, year(month_end)
), losses AS (
    SELECT st, calendar_year::INT AS calendar_year,
           count(claim_id) FILTER (acc_year = calendar_year) AS claim_rows,
           ifnull(sum(tl_inc_indem) FILTER (acc_year = calendar_year), 0)::BIGINT AS incurred,
           ifnull(sum(i_alae) FILTER (acc_year = calendar_year), 0)::BIGINT AS incurred_alae
    FROM main_rows, generate_series(2016, 2025) years(calendar_year)
    WHERE is_gl
    GROUP BY st, calendar_year
)
SELECT l.st, l.calendar_year, ifnull(earned, 0) AS earned_premium, claim_rows, incurred,
       incurred_alae, if(earned > 0, incurred / earned, NULL) AS loss_ratio
FROM losses l
LEFT JOIN year_ends e ON e.st IS NOT DISTINCT FROM l.st AND e.calendar_year = l.calendar_year
