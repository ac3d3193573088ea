-- The words of each document that lie in a 13-word window of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS width FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda n: array_to_string(words[n + 1:n + width], ' '))) AS gram
    FROM (SELECT * FROM items
          UNION ALL BY NAME
          SELECT * FROM texts, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i ON d.gram = i.gram AND d.doc_id IS NOT NULL AND i.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
