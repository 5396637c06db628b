WITH s AS (SELECT DISTINCT chunk_id, title, embedding FROM chunk_store WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
q AS (SELECT query_id, asked_at, embedding FROM search_queries WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
d AS (SELECT q.query_id, q.asked_at, s.chunk_id, s.title, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance FROM q, s),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM d QUALIFY rank <= 10),
t AS (SELECT query_id, title, asked_at, CAST(min(rank) AS INTEGER) AS best_rank FROM r GROUP BY ALL)
SELECT t.query_id, a.doc_id, t.title, t.best_rank, t.asked_at, a.fetched_at
FROM t JOIN (SELECT DISTINCT doc_id, title, fetched_at FROM article_dumps) a
  ON a.title = t.title AND a.fetched_at > t.asked_at AND a.fetched_at <= t.asked_at + INTERVAL 720 HOUR
