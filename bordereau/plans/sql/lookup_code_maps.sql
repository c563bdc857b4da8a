-- uses: build_gl_fact
SELECT policy_id, claim_id, class, groups.mapped_code AS mcg, tol, kinds.mapped_code AS loss_kind,
       st, zones.mapped_code AS state_zone, wprem
FROM build_gl_fact
LEFT JOIN (FROM code_maps WHERE map_name = 'class_group') groups ON groups.raw_code = class
LEFT JOIN (FROM code_maps WHERE map_name = 'loss_kind') kinds ON kinds.raw_code = tol
LEFT JOIN (FROM code_maps WHERE map_name = 'state_zone') zones ON zones.raw_code = st
