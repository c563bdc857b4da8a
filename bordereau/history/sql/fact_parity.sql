-- uses: delivered_records as raw_rows, standard_staging as staged_rows, fact_rows, replacements
WITH pairs AS (
    SELECT delivery_id AS old_id, current_delivery_id FROM replacements
    WHERE delivery_id != current_delivery_id
), before AS (
    SELECT old_id, f.* EXCLUDE (record_id, delivery_id)
    FROM pairs JOIN fact_rows f ON delivery_id = old_id
), after AS (
    SELECT old_id, f.* EXCLUDE (record_id, delivery_id)
    FROM pairs JOIN fact_rows f ON delivery_id = current_delivery_id
), sides AS (
    SELECT 0 AS side, * FROM (FROM before INTERSECT ALL FROM after)
    UNION ALL SELECT -1, * FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL SELECT 1, * FROM (FROM after EXCEPT ALL FROM before)
)
SELECT old_id AS delivery_id, current_delivery_id,
       count(*) FILTER (side = 0) AS matching_rows,
       count(*) FILTER (side = -1) AS only_old,
       count(*) FILTER (side = 1) AS only_new,
       ifnull(sum(side * wprem), 0)::BIGINT AS wprem_change,
       ifnull(sum(side * tl_inc_indem), 0)::BIGINT AS incurred_change
FROM pairs LEFT JOIN sides USING (old_id)
GROUP BY ALL
