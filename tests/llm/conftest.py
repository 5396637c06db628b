"""Small document tables that hold the awkward cases every text operator must take."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, content string, digest long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a table from (id, text) pairs; the last two columns clash with names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, f"src{(i or 0) % 3}" if i != 1 else None, "x", 7) for i, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, repeated rows, copies, near copies, a null id and a very long text."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nü", "Pe") for b in ("ra", "sto", "ten", "vë", "x")]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 120))) for _ in range(12)]
    rows = [(i, text) for i, text in enumerate(prose)]
    rows += [(20, None), (21, ""), (22, " \n\t "), (23, "two words"), (24, "a b c"), (25, "🙂 İ ß " * 3)]
    rows += [(30, prose[3]), (31, prose[3] + "  "), (32, prose[3]), (33, prose[4].replace(" ", "\n")), (34, prose[5] + " tail")]
    rows += [(35, prose[6][:300] + " changed " + prose[7][100:]), (35, prose[6][:300] + " changed " + prose[7][100:])]
    rows += [(None, prose[8]), (None, "no id here"), (40, " ".join(prose) * 20)]
    return rows
