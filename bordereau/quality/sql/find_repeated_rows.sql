SELECT pol_nbr AS policy_id, nullif(claim_nbr, 'NULL') AS claim_id, copies,
       wrt_prem::BIGINT * (copies - 1) AS excess_premium,
       if(claim_id IS NULL, NULL, copies - 1)
           * round(list_sum([0, pd_indem, case_rsv, -recovery_amt]))::BIGINT AS excess_incurred
FROM (SELECT *, count(*) AS copies FROM carrier_b_feed GROUP BY ALL)
WHERE copies > 1 AND asl IN (17.1, 17.2, 18.1, 18.2)
