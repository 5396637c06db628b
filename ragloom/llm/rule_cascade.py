"""Quality rules for texts, run as a cascade that stops at the first rejection.

Rules differ in what they cost and in how much they reject. Both are measured
on a small sample of the documents, inside a Spark task; the rules then run in
falling order of rejections per second. The order changes how long a
rejected text is looked at, never whether it is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.frames import WHITE_SPACE, prepare_workers

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
# Documents on which the cost and selectivity of the rules are measured.
SAMPLE_DOCUMENTS = 400


class Text:
    """A text and its measures, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside three-word windows that occur twice or more, the first time included."""
        words = self.words
        first: dict[tuple, int] = {}
        covered = bytearray(len(words))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            j = first.setdefault(window, i)
            if j != i:
                covered[i:i + 3] = covered[j:j + 3] = b"\x01\x01\x01"
        return sum(covered)

    @cached_property
    def capitals(self) -> float:
        """Share of capitals among the letters that have a case."""
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, upper + sum(map(str.islower, self.text)))

    @cached_property
    def wordy(self) -> float:
        """Share of words with a letter."""
        return sum(any(map(str.isalpha, word.decode())) for word in self.words) / max(1, len(self.words))


def fails_basics(text: Text) -> bool:
    return len(text.words) < FEWEST_WORDS or 100 * text.repeated_words > 50 * len(text.words)


# Each rule is true for a text it rejects.
RULES: dict[str, Callable[[Text], bool]] = {
    "basics": fails_basics,
    "symbols": lambda text: text.symbols > 0.2 * len(text.words),
    "capitals": lambda text: text.capitals > 0.5,
    "word length": lambda text: not 2 <= text.word_chars / max(1, len(text.words)) <= 20,
    "duplicate lines": lambda text: text.duplicate_lines > 0.5 * len(text.lines),
    "words without letters": lambda text: text.wordy < 0.7,
}


def measure_rules(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, id_col: str = "doc_id",
                  text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``rule``, ``seconds`` per text and share ``rejected`` of each rule, measured on ``sample`` documents."""
    prepare_workers(docs.sparkSession)
    picked = (docs.select(F.col(f"`{id_col}`").alias("picked")).where("picked IS NOT NULL")
              .orderBy(F.xxhash64("picked")).limit(sample).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected, seen = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen += 1
                for name, rule in rules.items():
                    start = time.perf_counter()
                    rejected[name] += rule(Text(text))
                    spent[name] += time.perf_counter() - start
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rules)), pa.array(list(spent.values()), pa.float64()), pa.array(list(rejected.values()), pa.int64()),
             pa.array([seen] * len(rules), pa.int64())], names=["rule", "seconds", "rejected", "seen"])

    texts = docs.join(F.broadcast(picked), F.col(f"`{id_col}`") == F.col("picked"), "left_semi").select(F.col(f"`{text_col}`"))
    return (texts.mapInArrow(run, "rule string, seconds double, rejected long, seen long").groupBy("rule")
            .agg((F.sum("seconds") / F.greatest(F.sum("seen"), F.lit(1))).alias("seconds"),
                 (F.sum("rejected") / F.greatest(F.sum("seen"), F.lit(1))).alias("rejected")))


def best_order(measured: DataFrame) -> list[str]:
    """Rule names by falling rejections per second; the cheaper one first where none rejects."""
    rows = measured.collect()  # one row per rule
    return [row["rule"] for row in sorted(rows, key=lambda r: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"], r["rule"]))]


def judge(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id``, the measures of every whole text, ``base_failed`` and ``kept``.

    ``kept`` is true if no rule rejects the text. Null and empty texts have no
    words and fail the basics. Repeated rows are judged alike; an empty table
    gives an empty result; other columns are ignored.
    """
    order = best_order(measure_rules(docs, rules, id_col, text_col))
    cascade = [rules[name] for name in order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = Text(value.as_py())
                rows.append((not any(rule(text) for rule in cascade), fails_basics(text), len(text.words), text.word_chars,
                             text.symbols, text.duplicate_lines, text.repeated_words))
            kept, failed, *counts = zip(*rows) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean")
