-- uses: main_rows, screened_rows
SELECT policy_id, claim_id, asl_normalized, wprem, prem,
       CASE WHEN reasons IS NOT NULL THEN 'quarantined'
            WHEN is_gl THEN 'published' ELSE 'not_gl' END AS outcome,
       reasons
FROM screened_rows
