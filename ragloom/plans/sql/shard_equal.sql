WITH d AS (SELECT DISTINCT doc_id FROM article_dumps),
r AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS r, count(*) OVER () AS n FROM d)
SELECT doc_id, CAST(CASE WHEN n < 4 THEN 0 ELSE least(r // (n // 4), 3) END AS INTEGER) AS shard
FROM r
