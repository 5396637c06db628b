SELECT title, min(doc_id) AS doc_id, count(DISTINCT doc_id) AS n_fetches
FROM article_dumps
GROUP BY title
