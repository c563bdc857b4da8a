-- uses: main_rows
SELECT policy_id, claim_id, tl_inc_indem, i_alae, sol FROM main_rows WHERE is_gl
