WITH v AS (SELECT doc_id, title, fetched_at, lead(fetched_at) OVER (PARTITION BY title ORDER BY fetched_at, doc_id) AS until
           FROM (SELECT DISTINCT doc_id, title, fetched_at FROM article_dumps)),
s AS (SELECT DISTINCT c.chunk_id, c.doc_id, c.embedding, v.title, v.fetched_at, v.until FROM chunk_store c JOIN v USING (doc_id)
      WHERE c.model = 'hashenc-64' AND c.embedding IS NOT NULL AND len(c.embedding) = 64 AND list_count(c.embedding) = 64),
q AS (SELECT query_id, embedding, asked_at FROM search_queries WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
d AS (SELECT q.query_id, s.chunk_id, s.title, s.doc_id, s.fetched_at, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance
      FROM q JOIN s ON s.fetched_at <= q.asked_at AND (s.until IS NULL OR q.asked_at < s.until))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS INTEGER) AS rank, chunk_id, distance, title, doc_id, fetched_at
FROM d QUALIFY rank <= 10
