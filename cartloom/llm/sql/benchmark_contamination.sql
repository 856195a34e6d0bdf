WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT id, words, least(len(words), 10) AS width,
               unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM split WHERE kind = 'item' AND len(words) > 0
    )
), document_windows AS (
    SELECT id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT id, words, width, unnest(range(1, len(words) - width + 2)) AS start
        FROM split, (SELECT DISTINCT width FROM item_windows) WHERE kind = 'document'
    )
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
