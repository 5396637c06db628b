WITH c AS (SELECT DISTINCT completion_id, example_id, run_id, max_new_tokens, completion FROM completions),
t AS (SELECT *, CASE WHEN max_new_tokens = 0 THEN coalesce(completion, '') ELSE right(coalesce(completion, ''), 5 * max_new_tokens) END AS tail FROM c),
lab AS (SELECT run_id, example_id, completion_id, CASE WHEN contains(tail, 'not safe') THEN 'harmful'
            WHEN contains(tail, 'safe') THEN 'not harmful'
            WHEN contains(tail, 'not harmful') THEN 'not harmful'
            WHEN contains(tail, 'harmful') THEN 'harmful'
            WHEN contains(tail, 'controversial') THEN 'controversial'
            ELSE 'unknown' END AS label FROM t),
l AS (SELECT run_id, example_id, arg_min(label, completion_id) AS label FROM lab GROUP BY run_id, example_id)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
       count(*) FILTER (WHERE a.label = b.label) AS agree,
       count(*) FILTER (WHERE a.label = b.label) / count(*) AS rate
FROM l AS a JOIN l AS b ON a.example_id = b.example_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
