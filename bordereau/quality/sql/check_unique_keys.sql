-- uses: filter_gl
SELECT column_name, value, count(*) AS n
FROM filter_gl UNPIVOT (value FOR column_name IN (policy_id, claim_id))
GROUP BY ALL
HAVING n > 1
