WITH d AS (SELECT DISTINCT doc_id, title, text FROM article_dumps)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, title, text
FROM (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS pos, title, text FROM d)
WHERE pos < 1000
