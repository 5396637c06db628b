SELECT doc_id, chunk_no, row_number() OVER (ORDER BY doc_id, chunk_no) - 1 AS new_id
FROM (SELECT DISTINCT doc_id, chunk_no FROM chunk_store)
