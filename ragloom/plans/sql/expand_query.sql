SELECT example_id, item || ' health effects' AS query_text
FROM ingredient_examples
