-- uses: main_rows
SELECT policy_id, claim_id, tl_paid_indem, tl_inc_indem, p_alae, i_alae, tl_paid_ulae, tl_inc_ulae,
       claim_status, status_date, i_occs, p_occs
FROM main_rows
WHERE is_gl
