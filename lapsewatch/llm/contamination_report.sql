WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT is_item, id, place, list(word) OVER ahead AS run
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split)
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
    SELECT id::VARCHAR AS item_id, run FROM runs WHERE is_item AND (len(run) = 10 OR place = 1)
), document_windows AS (
    SELECT id, place, run[1:size] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS size FROM item_windows) ON size <= len(run)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + len(run))) AS hit
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
