SELECT example_id,
       'Ingredient: ' || item || chr(10) || 'Classify this ingredient IN TWO WORDS as harmful, not harmful, controversial, or unknown based on its effect on human health. Do not output more than TWO WORDS.' AS prompt
FROM ingredient_examples
