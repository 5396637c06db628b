SELECT to_timestamp(floor(epoch(asked_at) / 3600) * 3600) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n, count(embedding) AS with_vector
FROM search_queries
GROUP BY 1
