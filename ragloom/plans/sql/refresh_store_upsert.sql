WITH cur AS (SELECT title, arg_max(doc_id, (fetched_at, doc_id)) AS current_doc_id FROM article_dumps GROUP BY title),
ch AS (SELECT DISTINCT chunk_id, doc_id, title FROM chunk_store),
st AS (SELECT title, list_sort(list(DISTINCT doc_id)) AS stored_doc_ids FROM ch GROUP BY title),
t AS (SELECT title FROM cur UNION SELECT title FROM st),
p AS (
    SELECT t.title, cur.current_doc_id, coalesce(st.stored_doc_ids, []::BIGINT[]) AS stored_doc_ids,
           (SELECT count(*) FROM ch WHERE ch.title = t.title AND ch.doc_id IS DISTINCT FROM cur.current_doc_id) AS stale_chunks
    FROM t LEFT JOIN cur ON cur.title = t.title LEFT JOIN st ON st.title = t.title
)
SELECT title, current_doc_id, stored_doc_ids, stale_chunks,
       CASE WHEN stored_doc_ids = [current_doc_id] THEN 'keep'
            WHEN len(stored_doc_ids) = 0 THEN 'insert'
            WHEN current_doc_id IS NULL THEN 'delete'
            ELSE 'replace' END AS action
FROM p
