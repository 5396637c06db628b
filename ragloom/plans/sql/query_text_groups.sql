WITH n AS (
    SELECT query_id, asked_at,
           trim(regexp_replace(lower(text), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')) AS text_norm
    FROM search_queries
)
SELECT text_norm, count(*) AS n_queries,
       arg_min(query_id, (asked_at, query_id)) AS first_query_id, min(asked_at) AT TIME ZONE 'UTC' AS first_asked_at
FROM n
WHERE text_norm IS NOT NULL AND text_norm <> ''
GROUP BY text_norm
