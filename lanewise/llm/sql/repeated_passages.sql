WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS MATERIALIZED (
    SELECT doc, low, bytes[low + 1 : low + 200] AS content
    FROM (SELECT doc, bytes, unnest(range(octet_length(bytes) - 199)) AS low FROM docs)
), repeated AS (
    SELECT doc, low FROM windows WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
), cuts AS (
    SELECT doc,
           list([coalesce(covered, 0), low] ORDER BY low) FILTER (covered IS NULL OR covered < low) AS gaps,
           max(low) + 200 AS tail
    FROM (SELECT *, lag(low + 200) OVER (PARTITION BY doc ORDER BY low) AS covered FROM repeated)
    GROUP BY doc
), remains AS (
    SELECT *,
           list_transform(gaps, lambda gap: hex(bytes[gap[1] + 1 : gap[2]])) AS pieces,
           coalesce(unhex(array_to_string(pieces, '')) || bytes[tail + 1 :], bytes) AS kept
    FROM docs
    LEFT JOIN cuts USING (doc)
)
SELECT doc_id,
       octet_length(bytes) AS n_bytes,
       octet_length(bytes) - octet_length(kept) AS n_removed,
       coalesce(len(gaps), 0) AS n_spans,
       sha256(kept) AS kept_sha256
FROM remains
