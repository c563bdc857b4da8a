-- uses: build_gl_fact
WITH amounts AS (
    SELECT 'premium' AS applies_to, wprem AS amount, 999999999 AS open_top FROM build_gl_fact
    UNION ALL
    SELECT 'loss', tl_inc_indem, 999999999999 FROM build_gl_fact WHERE tl_inc_indem > 0
), per_set AS (
    FROM amounts JOIN (SELECT DISTINCT set_name, applies_to FROM band_sets) USING (applies_to)
)
SELECT a.set_name, a.applies_to, b.set_name IS NOT NULL AS matched, band,
       count(*) AS row_count, sum(amount)::BIGINT AS total_amount
FROM per_set a
LEFT JOIN band_sets b ON a.set_name = b.set_name AND a.applies_to = b.applies_to
    AND amount BETWEEN band_min AND ifnull(band_max, open_top)
GROUP BY ALL
