WITH s AS (SELECT DISTINCT chunk_id, title, embedding FROM chunk_store WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
i AS (SELECT example_id, title, embedding FROM item_articles WHERE title IS NOT NULL),
q AS (SELECT * FROM i WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
d AS (SELECT q.example_id, q.title = s.title AS same, s.chunk_id, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance FROM q, s),
r AS (SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY distance, chunk_id) AS rank FROM d),
m AS (SELECT count(DISTINCT example_id) AS matched FROM r WHERE rank <= 4 AND same)
SELECT (SELECT count(*) FROM i) AS scored, matched, matched / nullif((SELECT count(*) FROM i), 0) AS match_share FROM m
