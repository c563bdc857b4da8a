WITH entries AS (
    SELECT 'code' AS kind, map_name AS lookup, raw_code AS key, mapped_code IS NULL AS no_value,
           false AS bad_range
    FROM code_maps
    UNION ALL
    SELECT 'band', set_name, band, band_min IS NULL, band_min IS NULL OR band_min > band_max
    FROM band_sets
), ranges AS MATERIALIZED (
    SELECT row_number() OVER () AS id, set_name, band_min::HUGEINT AS low,
           ifnull(band_max::HUGEINT, 1::HUGEINT << 64) AS high
    FROM band_sets
    WHERE low <= high
), counts AS (
    SELECT kind, lookup, count(*) AS row_count,
           count(*) FILTER (key IS NULL) AS null_keys,
           count(*) FILTER (no_value) AS null_values,
           count(DISTINCT key) FILTER (listings > 1) AS repeated_keys,
           count(*) FILTER (bad_range) AS bad_ranges
    FROM (SELECT *, count(*) OVER (PARTITION BY kind, lookup, key) AS listings FROM entries)
    GROUP BY ALL
), faults AS (
    SELECT *,
           (SELECT count(*) FROM ranges a JOIN ranges b USING (set_name)
            WHERE kind = 'band' AND set_name = lookup
              AND a.id < b.id AND a.low <= b.high AND b.low <= a.high) AS overlap_count,
           (SELECT count(DISTINCT high) FROM ranges a
            SEMI JOIN ranges later ON later.set_name = a.set_name AND later.low > a.high
            ANTI JOIN ranges b ON b.set_name = a.set_name AND a.high + 1 BETWEEN b.low AND b.high
            WHERE kind = 'band' AND a.set_name = lookup) AS gap_count
    FROM counts
)
SELECT *, CASE WHEN greatest(null_keys, null_values, repeated_keys, bad_ranges, overlap_count) > 0
               THEN 'error' WHEN gap_count > 0 THEN 'warn' ELSE 'pass' END AS status
FROM faults
