-- uses: build_gl_fact
SELECT st, acc_year,
       (row_number() OVER (PARTITION BY st, acc_year
                           ORDER BY sum(tl_inc_indem) DESC, claim_id))::INT AS claim_rank,
       claim_id, count(*) AS row_count,
       sum(tl_paid_indem)::BIGINT AS paid, sum(tl_inc_indem)::BIGINT AS incurred
FROM build_gl_fact
WHERE claim_id IS NOT NULL
GROUP BY st, acc_year, claim_id
QUALIFY claim_rank <= 10
