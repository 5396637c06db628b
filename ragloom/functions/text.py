"""Text expressions: token counting, white-space normalising and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token is a run of letters or digits, or one other character that is
# not a space, tab or line end.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r]"
WORD_RUN = r"[\p{L}\p{N}]+"
SKIPPED_CHARS = r"[ \t\n\r]"
# Tokens added around every text by the tokenizer (start and end markers).
SPECIAL_TOKENS = 2

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, next line, and the space separators of categories Zs, Zl and Zp.
UNICODE_SPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def token_marks(text: Column) -> Column:
    """Replace every token by one character and drop the skipped characters.

    Each word run becomes ``a`` and every other token keeps its own
    character, so the length of the result is the token count and each
    full stop of the text survives in order. Chunking relies on the latter.
    """
    return F.regexp_replace(F.regexp_replace(text, WORD_RUN, "a"), SKIPPED_CHARS, "")


def token_count(text: Column) -> Column:
    """Tokens of a text, including the two special tokens."""
    return F.length(token_marks(text)) + F.lit(SPECIAL_TOKENS)


def token_strings(text: Column) -> Column:
    """The text's tokens as an array of strings, in order (no special tokens)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def collapse_space(text: Column) -> Column:
    """Lower-case, turn every run of Unicode white space into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), UNICODE_SPACE_RUN, " "))


def article_url(lang: Column, title: Column, host_suffix: str = "pantrypedia.example") -> Column:
    """URL of an article: ``https://<lang>.<host>/wiki/<percent-encoded title>``.

    Titles are percent-encoded as UTF-8 with upper-case hex, keeping
    letters, digits and ``-_.~/``. ``url_encode`` follows form encoding, so
    its results are adjusted: ``+`` (a space) becomes ``%20``, ``*`` is
    encoded, and ``~`` and ``/`` are restored.
    """
    encoded = F.url_encode(title)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    return F.concat(F.lit("https://"), lang, F.lit(f".{host_suffix}/wiki/"), encoded)
