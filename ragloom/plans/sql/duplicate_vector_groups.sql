WITH v AS (SELECT DISTINCT chunk_id, embedding FROM chunk_store WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64)
SELECT min(chunk_id) AS first_chunk_id, count(*) AS n_chunks, list_sort(list(chunk_id)) AS chunk_ids
FROM v
GROUP BY embedding
HAVING count(*) >= 2
