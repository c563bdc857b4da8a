-- uses: build_gl_fact
WITH grid AS (
    SELECT day::DATE AS status_date, claim_status
    FROM generate_series(DATE '2015-12-31', DATE '2026-01-30', INTERVAL 1 DAY) days(day),
         (VALUES ('O'), ('C'), ('R')) statuses(claim_status)
)
SELECT status_date AS date_day, claim_status, count(carrier_code) AS transaction_count,
       sum(tl_paid_indem)::BIGINT AS total_paid_indemnity,
       sum(tl_inc_indem)::BIGINT AS total_incurred_indemnity,
       sum(i_alae)::BIGINT AS incurred_alae, sum(p_occs)::BIGINT AS paid_occurrences
FROM grid LEFT JOIN build_gl_fact USING (status_date, claim_status)
GROUP BY ALL
