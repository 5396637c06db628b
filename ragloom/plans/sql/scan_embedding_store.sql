SELECT DISTINCT chunk_id, doc_id, title, text, embedding
FROM chunk_store
WHERE model = 'hashenc-64' AND embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
