WITH c AS (SELECT DISTINCT chunk_id, doc_id, title, text FROM chunk_store),
n AS (SELECT chunk_id, doc_id, title,
             2 + len(regexp_extract_all(text, '[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r]')) AS n
      FROM c)
SELECT chunk_id, doc_id, title, CAST(n AS INTEGER) AS tokens_len, CAST(n - 512 AS INTEGER) AS unseen_tokens
FROM n
WHERE n > 512
