-- The words of each document that lie inside a ten-word window of a benchmark item.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, max(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
