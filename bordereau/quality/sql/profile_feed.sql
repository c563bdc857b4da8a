WITH kinds AS (
    UNPIVOT (SELECT typeof(first(COLUMNS(*))) FROM carrier_b_feed) ON COLUMNS(*)
    INTO NAME column_name VALUE kind
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM carrier_b_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT kinds.column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (value = 'NULL') AS token_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value)) FILTER (kind = 'VARCHAR')::INT AS max_length
FROM kinds LEFT JOIN cells ON kinds.column_name = cells.column_name
GROUP BY kinds.column_name
