WITH s AS (SELECT DISTINCT chunk_id, title, embedding FROM chunk_store WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
q AS (SELECT query_id, asked_at, embedding FROM search_queries WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
d AS (SELECT q.query_id, q.asked_at, s.chunk_id, s.title, list_reduce(list_transform(range(1, 65), lambda i: (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - s.embedding[i]::DOUBLE)), lambda a, b: a + b) AS distance FROM q, s),
a AS (SELECT query_id, asked_at, title FROM d QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) = 1),
f AS (SELECT *, CASE WHEN asked_at - lag(asked_at) OVER w <= INTERVAL 7 DAY THEN 0 ELSE 1 END AS fresh FROM a WINDOW w AS (PARTITION BY title ORDER BY asked_at, query_id)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY title ORDER BY asked_at, query_id) AS spell FROM f),
p AS (SELECT title, spell, min(asked_at) AS spell_start, max(asked_at) AS spell_end FROM n GROUP BY title, spell),
v AS (SELECT doc_id, title, fetched_at, lead(fetched_at) OVER (PARTITION BY title ORDER BY fetched_at) AS until
      FROM (SELECT title, fetched_at, max(doc_id) AS doc_id FROM article_dumps GROUP BY title, fetched_at))
SELECT v.doc_id, v.title, p.spell_start, p.spell_end,
       (SELECT count(*) FROM n WHERE n.title = p.title AND n.spell = p.spell AND n.asked_at >= v.fetched_at AND (v.until IS NULL OR n.asked_at < v.until)) AS searches,
       (epoch_us(least(coalesce(v.until, p.spell_end), p.spell_end)) - epoch_us(greatest(v.fetched_at, p.spell_start))) / 1e6 AS shared_seconds
FROM v JOIN p ON p.title = v.title AND v.fetched_at <= p.spell_end AND (v.until IS NULL OR v.until > p.spell_start)
