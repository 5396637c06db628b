SELECT example_id, prompt || chr(10) || chr(10) || 'Answer: ' || class || '<eos>' AS text
FROM ingredient_examples
