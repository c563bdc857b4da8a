-- uses: multi_carrier_fact
SELECT class, exp_base, sum(expo) AS exposure, sum(wexpo) AS weighted_exposure,
       sum(tl_inc_indem)::BIGINT AS total_incurred_indemnity, sum(i_alae)::BIGINT AS incurred_alae,
       sum(tl_paid_ulae)::BIGINT AS total_paid_ulae,
       sum(tl_inc_ulae)::BIGINT AS total_incurred_ulae,
       if(exposure > 0, ifnull(sum(tl_inc_indem + i_alae + tl_inc_ulae), 0) / exposure, NULL)
           AS loss_cost
FROM multi_carrier_fact
WHERE carrier_code = 'CARRIER_A'
GROUP BY class, exp_base
