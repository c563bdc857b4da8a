-- uses: build_gl_fact
SELECT policy_id, claim_id, wprem, tl_inc_indem
FROM build_gl_fact
WHERE contains(qc_flag, 'LOSS_ON_ZERO_PREM')
