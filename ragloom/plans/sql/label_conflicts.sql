WITH n AS (
    SELECT example_id, int_label,
           trim(regexp_replace(lower(item), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')) AS item_norm
    FROM ingredient_examples
)
SELECT item_norm, count(*) AS n_examples, list_sort(list(DISTINCT int_label)) AS labels,
       list_sort(list(example_id)) AS example_ids
FROM n
GROUP BY item_norm
HAVING count(DISTINCT int_label) > 1
