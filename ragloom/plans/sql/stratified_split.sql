WITH e AS (SELECT example_id, int_label FROM ingredient_examples),
n AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM e),
cnt AS (SELECT int_label, count(*) AS cnt FROM e GROUP BY int_label),
q AS (SELECT int_label, (t * cnt) // n AS fl, (t * cnt) % n AS rem, t FROM cnt, n),
q2 AS (SELECT int_label, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, int_label) <= t - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM q),
rk AS (SELECT example_id, int_label,
              row_number() OVER (PARTITION BY int_label ORDER BY md5('2024:' || CAST(example_id AS VARCHAR)), example_id) - 1 AS r
       FROM e),
sp AS (SELECT rk.example_id, rk.int_label, CASE WHEN rk.r < q2.quota THEN 'test' ELSE 'train' END AS split
       FROM rk JOIN q2 ON q2.int_label = rk.int_label)
SELECT example_id, int_label, split FROM sp
