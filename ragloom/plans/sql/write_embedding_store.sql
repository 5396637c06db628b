SELECT DISTINCT chunk_id, doc_id, chunk_no, title, site, text, tokens_len, embedding, model
FROM chunk_store
WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
