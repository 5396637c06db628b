SELECT title,
       arg_max(doc_id, (fetched_at, doc_id)) AS doc_id,
       max(fetched_at) AT TIME ZONE 'UTC' AS fetched_at,
       count(DISTINCT doc_id) AS n_fetches,
       arg_max(text IS NOT NULL AND text <> '', (fetched_at, doc_id)) AS has_text
FROM article_dumps
GROUP BY title
