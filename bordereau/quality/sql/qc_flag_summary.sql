-- uses: multi_carrier_fact
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY carrier_code, year) AS group_rows FROM multi_carrier_fact
)
SELECT carrier_code, year, flag, count(*) AS row_count, count(*) / max(group_rows) AS row_share,
       sum(wprem)::BIGINT AS written_premium, sum(tl_inc_indem)::BIGINT AS total_incurred_indemnity
FROM (SELECT *, unnest(string_split(ifnull(qc_flag, 'CLEAN'), ';')) AS flag FROM sized)
GROUP BY ALL
