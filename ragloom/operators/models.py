"""Model plug-ins and the Spark jobs that run them in batches.

Two plug-in points take user models: an encoder (texts to vectors) and a
generator (prompts to completions). Each runs inside Arrow-batched Python
tasks, built once per worker process. The defaults below are small and
deterministic so the whole dataflow runs offline:

* ``HashAttentionEncoder`` hashes tokens into a seeded embedding table,
  applies one self-attention step and returns the first token's final
  state (CLS pooling), not normalised.
* ``KeywordGenerator`` answers from cue words in the prompt's context.

They prove the dataflow, not model quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ragloom.functions.text import TOKEN_PATTERN
from ragloom.session import ship_package

_TABLES: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
_TOKEN_RE = None


def _tokens(text: str, most: int | None = None) -> Iterator[str]:
    """The tokens of a text, or the first ``most``; the rest of a long text is not read."""
    global _TOKEN_RE
    if _TOKEN_RE is None:
        import regex

        _TOKEN_RE = regex.compile(TOKEN_PATTERN)
    return (found.group() for found in islice(_TOKEN_RE.finditer(text), most))


@dataclass(frozen=True)
class HashAttentionEncoder:
    """Deterministic encoder: hashed token embeddings, one attention step, CLS pooling."""

    width: int = 64
    vocab: int = 1 << 15
    seed: int = 17
    # Most token positions read, markers included; None reads the whole text.
    max_tokens: int | None = None

    @property
    def name(self) -> str:
        return f"hashattn-{self.width}" + (f"-{self.max_tokens}" if self.max_tokens else "")

    def _tables(self, length: int):
        positions = max(512, 1 << (length - 1).bit_length())
        key = (self.width, self.vocab, self.seed)
        if key not in _TABLES or len(_TABLES[key][1]) < positions:
            rng = np.random.default_rng(self.seed)
            table = rng.standard_normal((self.vocab, self.width)).astype(np.float32) / math.sqrt(self.width)
            pos = np.arange(positions)[:, None] / np.power(10000.0, np.arange(self.width)[None, :] / self.width)
            position = (0.1 * np.where(np.arange(self.width) % 2 == 0, np.sin(pos), np.cos(pos))).astype(np.float32)
            mix = rng.standard_normal((self.width, self.width)).astype(np.float32) / math.sqrt(self.width)
            _TABLES[key] = (table, position, mix)
        return _TABLES[key]

    def token_ids(self, text: str) -> np.ndarray:
        """Start id 1, the hashed id of each token read, end id 2."""
        import xxhash

        body = [3 + xxhash.xxh64_intdigest(t.encode("utf-8")) % (self.vocab - 3)
                for t in _tokens(text, max(self.max_tokens - 2, 0) if self.max_tokens else None)]
        return np.array([1, *body, 2], dtype=np.int64)

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width), dtype=np.float32)
        for row, text in enumerate(texts):
            ids = self.token_ids(text or "")
            table, position, mix = self._tables(len(ids))
            states = table[ids] + position[: len(ids)]
            scores = states @ states[0] / math.sqrt(self.width)
            weights = np.exp(scores - scores.max())
            weights /= weights.sum()
            first = states[0] + weights @ states
            out[row] = np.tanh(first @ mix) * 4.0
        return out


# Texts per encoder call.
EMBED_BATCH = 64


def embed(df: DataFrame, text_col: str, encoder: HashAttentionEncoder | None = None,
          out_col: str = "embedding", batch_size: int = EMBED_BATCH) -> DataFrame:
    """Add one vector per row from ``encoder`` applied to ``text_col`` in Arrow batches.

    The encoder is called on at most ``batch_size`` texts at a time, so a
    neural model's memory stays bounded whatever size Arrow batches have.
    """
    encoder = encoder or HashAttentionEncoder()
    ship_package(df.sparkSession)

    @pandas_udf("array<float>")
    def encode(texts: pd.Series) -> pd.Series:
        values = texts.fillna("").tolist()
        vectors = []
        for start in range(0, len(values), batch_size):
            vectors.extend(encoder.encode(values[start:start + batch_size]))
        return pd.Series(vectors, dtype=object)

    # Declared non-deterministic only so that Catalyst never copies the model
    # call into a pushed-down filter, which would run the model twice.
    return df.withColumn(out_col, encode.asNondeterministic()(F.col(text_col)))


# Cue words the keyword generator reads in a prompt's context.
HARM_CUES = ("toxic", "harm", "risk", "banned", "carcinogen", "adverse", "warning", "limit")
SAFE_CUES = ("safe", "nutrient", "traditional", "widely", "natural", "vitamin", "fibre", "staple")


@dataclass(frozen=True)
class KeywordGenerator:
    """Rule-based stand-in for a language model; a pure function of the prompt."""

    context_marker: str = "\nContext: "
    name: str = "keyword-base"

    def answer(self, prompt: str) -> str:
        _, _, context = prompt.partition(self.context_marker)
        words = context.lower()
        harm = sum(words.count(c) for c in HARM_CUES)
        safe = sum(words.count(c) for c in SAFE_CUES)
        if harm > safe:
            return "harmful"
        if harm and harm == safe:
            return "controversial"
        return "not harmful"

    def generate(self, prompts: list[str], max_new_tokens: int) -> list[str]:
        out = []
        for prompt in prompts:
            words = self.answer(prompt or "").split()
            out.append(" ".join(words[:max(max_new_tokens, 0)]))
        return out


def generate(df: DataFrame, prompt_col: str, max_new_tokens: int, generator=None,
             batch_size: int = 8, out_col: str = "completion", echo_prompt: bool = False) -> DataFrame:
    """Add a completion per prompt, generated in micro-batches of ``batch_size``.

    The completion alone is returned unless ``echo_prompt`` asks for the
    prompt in front of it, as a decoder that decodes the whole output does.
    """
    generator = generator or KeywordGenerator()
    ship_package(df.sparkSession)

    @pandas_udf("string")
    def run(prompts: pd.Series) -> pd.Series:
        texts = prompts.fillna("").tolist()
        out: list[str] = []
        for start in range(0, len(texts), batch_size):
            out.extend(generator.generate(texts[start:start + batch_size], max_new_tokens))
        if echo_prompt:
            out = [p + c for p, c in zip(texts, out)]
        return pd.Series(out)

    # Non-deterministic for the same reason as ``embed``: one model call per row.
    return df.withColumn(out_col, F.when(F.col(prompt_col).isNotNull(), run.asNondeterministic()(F.col(prompt_col))))

