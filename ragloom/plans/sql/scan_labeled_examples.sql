WITH c AS (SELECT *, trim(replace(lower(class), '_', ' ')) AS clean_class FROM ingredient_examples)
SELECT example_id, item, prompt, clean_class, int_label,
       coalesce(clean_class = CASE int_label WHEN 0 THEN 'not harmful' WHEN 1 THEN 'harmful' WHEN 2 THEN 'controversial' END, false) AS label_ok
FROM c
