SELECT DISTINCT doc_id, shard, title, site, lang, text, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM article_dumps
