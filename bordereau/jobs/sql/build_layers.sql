-- The rows of every layer of each of the builds, with the values that its lookups give them.
-- uses: screened_rows, lookups_in_use
WITH staged AS (
    SELECT build, lines, screened_rows.* EXCLUDE (sub, cov, policy_size_band, claim_status, sol)
    FROM builds JOIN screened_rows ON reasons IS NULL OR NOT screened
), gl AS (
    FROM staged WHERE list_contains(lines, asl_normalized)
), policies AS (
    SELECT gl.*, s.mapped_code AS sub, c.mapped_code AS cov, b.code AS policy_size_band
    FROM gl
    LEFT JOIN lookups_in_use s
        ON s.build = gl.build AND s.lookup = 'asl_to_subline' AND s.code = asl_normalized
    LEFT JOIN lookups_in_use c
        ON c.build = gl.build AND c.lookup = 'asl_to_coverage' AND c.code = asl_normalized
    LEFT JOIN lookups_in_use b
        ON b.build = gl.build AND b.lookup = 'policy_size_bands'
       AND wprem BETWEEN b.band_min AND b.band_top
), claims AS (
    SELECT p.*, s.mapped_code AS claim_status
    FROM policies p
    LEFT JOIN lookups_in_use s
        ON s.build = p.build AND s.lookup = 'claim_status_codes' AND s.code = clm_status_raw
), sized AS (
    SELECT c.*, if(tl_inc_indem = 0 AND i_alae > 0, '0', b.code) AS sol
    FROM claims c
    LEFT JOIN lookups_in_use b
        ON b.build = c.build AND b.lookup = 'size_of_loss_bands'
       AND if(tl_inc_indem > 0, tl_inc_indem, NULL) BETWEEN b.band_min AND b.band_top
)
SELECT 'staged' AS layer, * FROM staged
UNION ALL BY NAME SELECT 'gl' AS layer, * FROM gl
UNION ALL BY NAME SELECT 'policies' AS layer, * FROM policies
UNION ALL BY NAME SELECT 'claims' AS layer, * FROM claims
UNION ALL BY NAME SELECT unnest(['sol', 'fact']) AS layer, * FROM sized
