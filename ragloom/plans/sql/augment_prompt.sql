WITH s AS (SELECT DISTINCT chunk_id, embedding, text FROM chunk_store WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
pick AS (SELECT text, min(query_id) AS query_id FROM search_queries WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64 GROUP BY text),
ex AS (SELECT e.example_id, e.prompt, p.query_id FROM ingredient_examples e LEFT JOIN pick p ON p.text = e.item || ' health effects'),
q AS (SELECT query_id, embedding FROM search_queries WHERE query_id IN (SELECT query_id FROM ex)),
d AS (SELECT q.query_id, s.chunk_id, s.text, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance FROM q, s),
r AS (SELECT query_id, text, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM d),
ctx AS (SELECT query_id, string_agg(text, '. ' ORDER BY rank) AS context FROM r WHERE rank <= 4 GROUP BY query_id)
SELECT ex.example_id, ex.prompt || chr(10) || 'Context: ' || coalesce(ctx.context, '') AS prompt_out
FROM ex LEFT JOIN ctx ON ctx.query_id = ex.query_id
