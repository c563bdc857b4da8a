-- uses: union_carriers
SELECT carrier_code, asl_normalized,
       ifnull(asl_normalized IN ('171', '172', '181', '182'), false) AS kept,
       count(*) AS row_count, count(claim_id) AS claim_rows,
       sum(ifnull(wprem, 0))::BIGINT AS written_premium,
       count(*) / sum(count(*)) OVER (PARTITION BY carrier_code) AS row_share
FROM union_carriers
GROUP BY carrier_code, asl_normalized
