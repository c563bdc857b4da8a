-- uses: build_gl_fact
SELECT sum(ifnull(prem, 0)) AS total_prem,
       sum(ifnull(tl_inc_indem, 0))::BIGINT AS total_inc,
       if(total_prem = 0, NULL, total_inc / total_prem) AS loss_ratio,
       if(total_prem > 0 AND loss_ratio NOT BETWEEN 0.2 AND 2.0, 'warn', 'pass') AS status
FROM build_gl_fact
