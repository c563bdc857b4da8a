-- uses: replace_submissions
SELECT carrier_code, eval_date,
       sum(ifnull(prem, 0)) AS total_prem,
       sum(ifnull(tl_inc_indem, 0))::BIGINT AS total_inc,
       if(total_prem = 0, NULL, total_inc / total_prem) AS loss_ratio,
       total_prem > 0 AND loss_ratio NOT BETWEEN 0.2 AND 2.0 AS loss_ratio_warns,
       count(claim_id) AS total_claims,
       count(*) FILTER (tl_inc_indem < 0) AS neg_count,
       20 * neg_count > total_claims AS negative_warns,
       count(claim_id) FILTER (ifnull(wprem, 0) = 0) AS orphan_count
FROM replace_submissions
GROUP BY carrier_code, eval_date
