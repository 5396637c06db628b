SELECT DISTINCT doc_id, shard, title, site, text
FROM article_dumps
WHERE text IS NOT NULL AND text <> ''
