WITH d AS (SELECT DISTINCT doc_id, shard FROM article_dumps),
s AS (SELECT count(*) // 4 AS size FROM d),
r AS (SELECT doc_id, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS pos FROM d)
SELECT doc_id, shard, CAST(pos AS INTEGER) AS pos
FROM r, s
WHERE pos < size
