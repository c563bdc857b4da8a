-- Each document's words and its source's target, resharing the excess one pass at a time.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source
), passes(pass, words_per_weight) AS (
    SELECT 0, sum(source_size) / sum(weight) FROM sources
    UNION ALL
    SELECT pass + 1,
           (SELECT sum(if(weight * words_per_weight > 3 * source_size, -2, 1) * source_size)
                   / sum(if(weight * words_per_weight > 3 * source_size, 0, weight))
            FROM sources)
    FROM passes WHERE pass < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT arg_max(words_per_weight, pass) FROM passes))::DOUBLE
           AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
