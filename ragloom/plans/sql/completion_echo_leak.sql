WITH c AS (SELECT DISTINCT completion_id, example_id, run_id, max_new_tokens, completion FROM completions),
p AS (SELECT example_id,
             'Ingredient: ' || item || chr(10) || 'Classify this ingredient IN TWO WORDS as harmful, not harmful, controversial, or unknown based on its effect on human health. Do not output more than TWO WORDS.' AS prompt
      FROM ingredient_examples),
t AS (SELECT c.completion_id, c.run_id,
             CASE WHEN max_new_tokens = 0 THEN coalesce(completion, '') ELSE right(coalesce(completion, ''), 5 * max_new_tokens) END AS tail_a,
             CASE WHEN max_new_tokens = 0 THEN p.prompt || coalesce(completion, '')
                  ELSE right(p.prompt || coalesce(completion, ''), 5 * max_new_tokens) END AS tail_e
      FROM c LEFT JOIN p ON p.example_id = c.example_id),
l AS (SELECT completion_id, run_id,
             CASE WHEN contains(tail_a, 'not safe') THEN 'harmful' WHEN contains(tail_a, 'safe') THEN 'not harmful'
                  WHEN contains(tail_a, 'not harmful') THEN 'not harmful' WHEN contains(tail_a, 'harmful') THEN 'harmful'
                  WHEN contains(tail_a, 'controversial') THEN 'controversial' ELSE 'unknown' END AS alone,
             CASE WHEN contains(tail_e, 'not safe') THEN 'harmful' WHEN contains(tail_e, 'safe') THEN 'not harmful'
                  WHEN contains(tail_e, 'not harmful') THEN 'not harmful' WHEN contains(tail_e, 'harmful') THEN 'harmful'
                  WHEN contains(tail_e, 'controversial') THEN 'controversial' ELSE 'unknown' END AS echoed
      FROM t)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE alone IS DISTINCT FROM echoed) AS changed
FROM l
GROUP BY run_id
