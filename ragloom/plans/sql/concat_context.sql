WITH s AS (SELECT DISTINCT chunk_id, embedding FROM chunk_store WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
q AS (SELECT query_id, embedding FROM search_queries WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
d AS (SELECT q.query_id, s.chunk_id, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance FROM q, s),
r AS (SELECT query_id, chunk_id, distance,
             row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM d),
c AS (SELECT DISTINCT chunk_id, doc_id, title, text FROM chunk_store)
SELECT r.query_id, string_agg(c.text, '. ' ORDER BY r.rank) AS context, CAST(count(*) AS INTEGER) AS n_hits
FROM r JOIN c ON c.chunk_id = r.chunk_id
WHERE r.rank <= 4
GROUP BY r.query_id
