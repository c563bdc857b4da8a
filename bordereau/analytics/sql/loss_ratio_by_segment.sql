-- uses: build_gl_fact
WITH segments AS (
    SELECT st, class, ifnull(sum(prem), 0) AS earned_premium,
           ifnull(sum(tl_inc_indem), 0)::BIGINT AS incurred,
           ifnull(sum(i_alae), 0)::BIGINT AS incurred_alae, count(claim_id) AS claim_rows
    FROM build_gl_fact GROUP BY ALL
)
SELECT *, if(earned_premium > 0, incurred / earned_premium, NULL) AS loss_ratio,
       if(earned_premium > 0, (incurred + incurred_alae) / earned_premium, NULL) AS loss_alae_ratio,
       if(sum(earned_premium) OVER state > 0,
          sum(incurred) OVER state / sum(earned_premium) OVER state, NULL) AS state_loss_ratio,
       CASE WHEN loss_ratio < 0.2 THEN 'LOW' WHEN loss_ratio > 2.0 THEN 'HIGH'
            WHEN loss_ratio IS NOT NULL THEN 'OK' END AS verdict
FROM segments
WINDOW state AS (PARTITION BY st)
