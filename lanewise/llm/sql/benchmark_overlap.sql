WITH docs AS MATERIALIZED (
    SELECT doc, doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{folded_documents}}
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, words[place : place + 9] AS phrase
    FROM (SELECT item_id, words, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
), ahead AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), phrases AS (
    SELECT doc, place, ten[:size] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS covered FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT doc,
           count(DISTINCT covered) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY doc
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM docs
LEFT JOIN totals USING (doc)
