WITH c AS (SELECT DISTINCT chunk_id, doc_id, title FROM chunk_store),
t AS (SELECT title, count(*) AS n_chunks, count(DISTINCT doc_id) AS n_docs FROM c GROUP BY title)
SELECT title, n_chunks, n_docs, n_chunks / (SELECT count(*) FROM c) AS share,
       row_number() OVER (ORDER BY n_chunks DESC, title) AS rank
FROM t
