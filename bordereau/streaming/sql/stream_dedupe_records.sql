SELECT DISTINCT record_id, delivery_id, sent_at, pol_nbr, claim_nbr, wrt_prem FROM delivery_rows
