"""Plain article text from stored HTML pages, with native regular expressions.

The article body is the ``<article>`` element when present, else ``<body>``.
Scripts, styles, comments, navigation, headers, footers, asides, forms and
advertisement blocks are removed with their content; block-level ends become
line breaks so headings stay on lines of their own; remaining tags are
dropped and character references are decoded.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ragloom.session import ship_package

# Elements removed together with everything inside them.
DROPPED_ELEMENTS = ["script", "style", "noscript", "template", "nav", "footer", "aside", "form", "iframe"]
# Elements whose start and end begin a new line (unclosed ones included).
BLOCK_ELEMENTS = ["p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "tr", "table", "section",
                  "article", "blockquote", "pre", "dd", "dt", "figcaption"]


def _strip(col: Column, pattern: str, repl: str = "") -> Column:
    return F.regexp_replace(col, pattern, repl)


def page_title(page_html: Column) -> Column:
    title = F.regexp_extract(page_html, r"(?is)<title[^>]*>(.*?)</title>", 1)
    heading = F.regexp_extract(page_html, r"(?is)<h1[^>]*>(.*?)</h1>", 1)
    raw = F.when(title != F.lit(""), title).otherwise(heading)
    return F.trim(_strip(raw, r"<[^>]+>"))


def page_body(page_html: Column) -> Column:
    article = F.regexp_extract(page_html, r"(?is)<article\b[^>]*>(.*)</article>", 1)
    body = F.regexp_extract(page_html, r"(?is)<body\b[^>]*>(.*)</body>", 1)
    return (F.when(article != F.lit(""), article)
            .when(body != F.lit(""), body)
            .otherwise(page_html))


def page_text(page_html: Column) -> Column:
    """Plain text with headings and paragraphs as lines; references still encoded."""
    # The header of an article holds its heading; the header of a page does not belong to the text.
    has_article = F.regexp_like(page_html, F.lit(r"(?is)<article\b[^>]*>.*</article>"))
    text = F.when(has_article, page_body(page_html)).otherwise(
        _strip(page_body(page_html), r"(?is)<header\b[^>]*>.*?</header\s*>"))
    text = _strip(text, r"(?s)<!--.*?-->")
    for tag in DROPPED_ELEMENTS:
        text = _strip(text, rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>")
    blocks = "|".join(BLOCK_ELEMENTS)
    text = _strip(text, rf"(?i)</?(?:{blocks})\b[^>]*>|<br\s*/?>", "\n")
    text = _strip(text, r"<[^>]*>")
    text = _strip(text, r"[ \t\r\f]+", " ")
    text = _strip(text, r" ?\n ?", "\n")
    text = _strip(text, r"\n{2,}", "\n")
    return F.trim(_strip(text, r"^\n+|\n+$"))


# An element with the class ``ad``; class names that only contain the letters, such as ``ad-free``, don't count.
_AD = re.compile(r"""<(\w+)\b[^>]*\bclass\s*=\s*(?:"(?:[^"]*\s)?ad(?:\s[^"]*)?"|'(?:[^']*\s)?ad(?:\s[^']*)?'|ad(?=[\s>]))[^>]*>""", re.IGNORECASE)


def without_ads(page: str | None) -> str | None:
    """``page`` without its advertisement elements, whatever is nested in them."""
    if page is None:
        return None
    kept, done = [], 0
    for start in _AD.finditer(page):
        if start.start() < done:
            continue
        kept.append(page[done:start.start()])
        depth, done = 1, start.end()
        for tag in re.compile(rf"<(/?){start[1]}\b[^>]*>", re.IGNORECASE).finditer(page, start.end()):
            depth += -1 if tag[1] else 1
            if not depth:
                done = tag.end()
                break
    return "".join([*kept, page[done:]])


def drop_ads(page_html: Column) -> Column:
    """Remove advertisement elements in Arrow batches."""
    return pandas_udf(lambda pages: pages.map(without_ads), "string")(page_html)


def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else html.unescape(t))


def decode_references(text: Column) -> Column:
    """Decode character references (``&amp;``, ``&#233;`` ...) in Arrow batches."""
    return pandas_udf(_unescape, "string")(text)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, title, text``."""
    ship_package(pages.sparkSession)
    clean = pages.select(id_col, url_col, page_title(F.col(html_col)).alias("_t"), drop_ads(F.col(html_col)).alias("_h"))
    staged = clean.select(id_col, url_col, "_t", page_text(F.col("_h")).alias("_x"))
    return staged.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         decode_references(F.col("_t")).alias("title"), decode_references(F.col("_x")).alias("text"))
