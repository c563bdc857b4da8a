-- uses: line_filter_audit
WITH views(layer, view_name) AS (
    VALUES ('staged', 'staged_transactions'), ('gl', 'gl_transactions'),
           ('policies', 'gl_policies'), ('claims', 'gl_claims'),
           ('sol', 'gl_loss_sizes'), ('flags', 'gl_flagged')
)
SELECT layer, view_name,
       ifnull(sum(row_count), 0)::BIGINT AS row_count,
       ifnull(sum(claim_rows), 0)::BIGINT AS claim_rows,
       ifnull(sum(written_premium), 0)::BIGINT AS written_premium
FROM views LEFT JOIN line_filter_audit ON kept OR layer = 'staged'
GROUP BY layer, view_name
