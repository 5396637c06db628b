SELECT DISTINCT doc_id, title, CAST(length(text) AS INTEGER) AS n_chars
FROM article_dumps
WHERE length(text) > 100
