-- uses: main_rows
WITH assessed AS (
    SELECT *, wprem >= 0 AS wprem_not_negative,
           NOT is_gl OR prem <= wprem * 1.001 AS prem_le_wprem,
           policy_eff_date <= policy_exp_date AS term_in_order,
           claim_id IS NULL OR acc_date <= rpt_date AS report_in_order
    FROM main_rows
)
SELECT rule_name, policy_id, claim_id, policy_eff_date, policy_exp_date, acc_date, rpt_date,
       wprem, prem
FROM assessed
UNPIVOT (holds FOR rule_name IN (wprem_not_negative, prem_le_wprem, term_in_order, report_in_order))
WHERE NOT holds
