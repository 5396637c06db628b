"""Prompt texts: the classification instruction, search text, context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classification instruction; {ing} stands for the ingredient.
PROMPT_TEMPLATE = (
    "Ingredient: {ing}\nClassify this ingredient IN TWO WORDS as harmful, not harmful, "
    "controversial, or unknown based on its effect on human health. "
    "Do not output more than TWO WORDS."
)
# Appended to an ingredient to make its search text.
QUERY_SUFFIX = " health effects"
# Put between the prompt and the retrieved context.
CONTEXT_MARKER = "\nContext: "
# Put between retrieved chunk texts.
CONTEXT_SEPARATOR = ". "
# Training text: prompt, answer marker, class, end marker.
ANSWER_MARKER = "\n\nAnswer: "
END_MARKER = "<eos>"


def render_prompt(item: Column, template: str = PROMPT_TEMPLATE, slot: str = "{ing}") -> Column:
    """Put ``item`` into the template; braces inside the item stay literal."""
    before, _, after = template.partition(slot)
    return F.concat(F.lit(before), item, F.lit(after))


def expand_query(item: Column, suffix: str = QUERY_SUFFIX) -> Column:
    """Search text of an item: the item, unchanged, followed by the suffix."""
    return F.concat(item, F.lit(suffix))


def augment_prompt(prompt: Column, context: Column, marker: str = CONTEXT_MARKER) -> Column:
    """Prompt followed by the context line; null prompt stays null."""
    return F.concat(prompt, F.lit(marker), F.coalesce(context, F.lit("")))


def training_text(prompt: Column, label: Column) -> Column:
    """Prompt, answer marker, class and end marker; null when either is null."""
    return F.concat(prompt, F.lit(ANSWER_MARKER), label, F.lit(END_MARKER))
