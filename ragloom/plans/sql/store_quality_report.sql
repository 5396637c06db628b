WITH t AS (SELECT model, count(*) AS n_rows FROM chunk_store GROUP BY model),
c AS (SELECT DISTINCT chunk_id, model, embedding, text FROM chunk_store)
SELECT t.model, t.n_rows, count(*) AS n_chunks, t.n_rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE c.embedding IS NULL) AS null_vectors,
       count(*) FILTER (WHERE c.embedding IS NOT NULL
                        AND (len(c.embedding) <> 64 OR list_count(c.embedding) <> len(c.embedding))) AS bad_width,
       count(*) FILTER (WHERE c.text = '') AS empty_text
FROM c JOIN t ON c.model = t.model
GROUP BY t.model, t.n_rows
