WITH RECURSIVE docs AS MATERIALIZED (
    SELECT doc, doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words FROM {{folded_documents}}
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, concat_ws(' ', word, following_word) AS shingle
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS following_word FROM docs)
    WHERE following_word IS NOT NULL OR n_words = 1
), sizes AS MATERIALIZED (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), pairs AS (
    SELECT a.doc AS doc, b.doc AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.doc, other
    FROM pairs
    JOIN sizes a ON a.doc = pairs.doc
    JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached AS (
    SELECT doc, doc_id AS origin FROM docs
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs
JOIN (SELECT doc, min(origin) AS component_id FROM reached GROUP BY doc) USING (doc)
LEFT JOIN sizes USING (doc)
