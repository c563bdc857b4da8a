-- uses: build_gl_fact
WITH maps(map_name) AS (
    VALUES ('class_group'), ('loss_kind'), ('state_zone')
), before AS (
    SELECT map_name, ifnull(wprem, 0) AS wprem,
           MAP {'class_group': class, 'loss_kind': tol, 'state_zone': st}[map_name] AS raw_code
    FROM build_gl_fact, maps
), after AS (
    FROM before LEFT JOIN code_maps USING (map_name, raw_code)
), totals AS (
    SELECT map_name,
           (SELECT count(*) FROM before WHERE map_name = maps.map_name) AS src_rows,
           (SELECT count(*) FROM after WHERE map_name = maps.map_name) AS mart_rows,
           (SELECT sum(wprem)::BIGINT FROM before WHERE map_name = maps.map_name) AS src_wprem,
           (SELECT sum(wprem)::BIGINT FROM after WHERE map_name = maps.map_name) AS mart_wprem
    FROM maps
)
SELECT *, if(src_wprem = 0, NULL, abs(mart_wprem - src_wprem) / src_wprem) AS diff_pct,
       if(diff_pct >= 0.001, 'error', 'pass') AS status
FROM totals
