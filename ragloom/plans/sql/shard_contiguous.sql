WITH d AS (SELECT DISTINCT doc_id FROM article_dumps),
r AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS r, count(*) OVER () AS n FROM d),
p AS (SELECT doc_id, r, n // 4 AS q, n % 4 AS m FROM r)
SELECT doc_id,
       CAST(CASE WHEN r < m * (q + 1) THEN r // (q + 1) ELSE m + (r - m * (q + 1)) // q END AS INTEGER) AS shard
FROM p
