"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and passwords are drawn at random, words are not. Every long unbroken
token is read in the smallest encoding that has all its characters, and its
symbol sequence goes through three tests: chi-squared for a uniform alphabet,
runs above and below the middle, and serial correlation. Their joint departure
from randomness is compared with that of ordinary text of the same length in
the same encoding, simulated from the letter pairs of the whole collection.
That gives a p-value for "this is ordinary text". Ordinary text hardly ever
looks random, so most texts are simulated with flatter letter pairs and weighted
by how much likelier ordinary text is to have them (importance sampling). This
resolves p-values far below one in the number of texts, as a few keys among
millions of ordinary tokens need. Within each class of lengths
the false-discovery rate over all tokens of the collection is held at
``FALSE_SHARE`` (Benjamini and Hochberg), so short tokens, of which there are
many and which look random by chance, need stronger evidence.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm.frames import prepare_workers
from ragloom.session import checkpoint_root

# Known forms. Group 2 of an assignment is its value.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

# An equals sign belongs to a token only as padding at its end, so name=value is two tokens.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/=_-]))?")
# The parts of a token between the signs of one base64 alphabet.
_PARTS = (re.compile("[A-Za-z0-9_-]{20,}"), re.compile("[A-Za-z0-9+/]{20,}"))
# Encodings from the smallest alphabet up, symbols in order of value.
ENCODINGS = {
    "decimal": string.digits, "hex": string.digits + "abcdef", "upper hex": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase, "upper": string.ascii_uppercase, "base32": string.ascii_uppercase + "234567",
    "alphanumeric": string.ascii_uppercase + string.ascii_lowercase + string.digits,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
# Lower ends of the length classes.
LENGTHS = (20, 28, 40, 56, 80, 112, 160)
# Powers of the letter-pair shares that texts are simulated with, from ordinary to uniform, and texts for each.
FLATTENED = (1, 0.85, 0.7, 0.55, 0.4, 0.25, 0.1, 0)
SIMULATED_TEXTS = 2000
# Evidence against ordinary text is the negative logarithm of the p-value in steps of this size, rounded down.
EVIDENCE_STEP = 0.1
FALSE_SHARE = 0.01


def departure(symbols: np.ndarray, size: int) -> np.ndarray:
    """How far each row of ``symbols`` (values below ``size``) is from a random sequence, over all three tests."""
    n, length = symbols.shape
    bins = int(min(size, max(2, length // 5)))
    folded = symbols * bins // size
    share = np.bincount(np.arange(size) * bins // size, minlength=bins) / size
    counts = np.stack([(folded == b).sum(axis=1) for b in range(bins)], axis=1)
    chi = ((counts - length * share) ** 2 / (length * share)).sum(axis=1)
    free = bins - 1
    uniform = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / np.sqrt(2 / (9 * free))

    high = symbols >= size / 2
    above = high.sum(axis=1)
    runs = 1 + (high[:, 1:] != high[:, :-1]).sum(axis=1)
    expected = 1 + 2 * above * (length - above) / length
    spread = np.sqrt(np.maximum((expected - 1) * (expected - 2) / (length - 1), 0.25))

    centred = symbols - symbols.mean(axis=1, keepdims=True)
    power = np.maximum((centred ** 2).sum(axis=1), 1e-9)
    serial = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / power * np.sqrt(length)
    return np.maximum(uniform, 0) ** 2 + ((runs - expected) / spread) ** 2 + serial ** 2


def encoding_of(token: str) -> str | None:
    """The smallest encoding that has all characters of ``token``."""
    used = set(token)
    return next((name for name, alphabet in ENCODINGS.items() if used <= set(alphabet)), None)


def length_class(length: int) -> int:
    return int(np.searchsorted(LENGTHS, length, side="right")) - 1


def letter_pairs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each ASCII character follows another in all texts, white space left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 14, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(b"".join((text.as_py() or "").encode("ascii", "ignore").split()), np.uint8).astype(np.int64)
                sums += np.bincount(data[:-1] * 128 + data[1:], minlength=1 << 14) if len(data) > 1 else 0
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["pair", "n"])

    pairs = np.zeros(1 << 14)
    rows = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per pair of ASCII characters
        pairs[row["pair"]] = row["n"]
    return pairs.reshape(128, 128)


def simulated_departures(name: str, pairs: np.ndarray, simulated: int = SIMULATED_TEXTS, seed: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length class the sorted departures of simulated texts, and the logarithm of the share of ordinary text up to each."""
    codes = np.frombuffer(ENCODINGS[name].encode(), np.uint8)
    rng = np.random.default_rng([seed, list(ENCODINGS).index(name)])
    follows = pairs[np.ix_(codes, codes)] + 1e-3 * max(1.0, pairs.sum() / 1e6)
    first = np.stack([follows.sum(axis=1) ** power for power in FLATTENED])
    first /= first.sum(axis=1, keepdims=True)
    steps = np.stack([(follows / follows.sum(axis=1, keepdims=True)) ** power for power in FLATTENED])
    steps /= steps.sum(axis=2, keepdims=True)
    log_steps, sums = np.log(steps), np.cumsum(steps, axis=2)

    power = np.repeat(np.arange(len(FLATTENED)), simulated)
    text = np.empty((len(power), LENGTHS[-1]), np.int64)
    text[:, 0] = np.minimum((np.cumsum(first, axis=1)[power] < rng.random((len(power), 1))).sum(axis=1), len(codes) - 1)
    # How likely each text is under each power.
    likely, found = np.log(first)[:, text[:, 0]], []
    for i in range(1, LENGTHS[-1]):
        text[:, i] = np.minimum((sums[power, text[:, i - 1]] < rng.random((len(power), 1))).sum(axis=1), len(codes) - 1)
        likely += log_steps[:, text[:, i - 1], text[:, i]]
        if i + 1 in LENGTHS:
            weights = likely[0] - np.logaddexp.reduce(likely, axis=0) - np.log(simulated)
            departures = departure(text[:, :i + 1], len(codes))
            order = np.argsort(departures)
            found.append((departures[order], np.minimum(np.logaddexp.accumulate(weights[order]), 0)))
    return found


def ordinary_departures(spark: SparkSession, pairs: np.ndarray) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """``simulated_departures`` by encoding and length class, one task for each encoding."""
    names = list(ENCODINGS)

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                departures, shares = zip(*simulated_departures(names[i], pairs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(LENGTHS), pa.int64()), pa.array(range(len(LENGTHS)), pa.int32()),
                     *[pa.array([values.tobytes() for values in column], pa.binary()) for column in (departures, shares)]],
                    names=["encoding", "level", "departures", "shares"])

    rows = spark.range(0, len(names), 1, len(names)).mapInArrow(simulate, "encoding long, level int, departures binary, shares binary")
    return {(names[row["encoding"]], row["level"]): (np.frombuffer(row["departures"]), np.frombuffer(row["shares"]))
            for row in rows.collect()}  # one row per encoding and length class


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets of known form, in order."""
    spans = []
    lower = text.encode().lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)])


def _evidence(token: str, ordinary: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]) -> tuple[int, float] | None:
    """Length class of a token and the negative logarithm of its p-value, None where it is too short or fits no encoding."""
    name = encoding_of(token) if len(token) >= LENGTHS[0] else None
    if name is None:
        return None
    level = length_class(len(token))
    symbols = np.array([[ENCODINGS[name].index(c) for c in token]])
    departures, shares = ordinary[name, level]
    place = np.searchsorted(departures, departure(symbols, len(ENCODINGS[name]))[0], side="right")
    return level, -shares[min(place, len(shares) - 1)]


def _cut_evidence(token: str, ordinary: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int, int, float]]:
    """``(start, end, length class, evidence)`` of the parts of a token that no single encoding has.

    Such a token joins a key to a path or name. It is cut at the signs of one
    base64 alphabet or at those of the other, whichever finds more. Having
    two ways to find something costs the logarithm of two in evidence.
    """
    ways = []
    for part in _PARTS:
        found = [(m.start(), m.end(), _evidence(m[0], ordinary)) for m in part.finditer(token)]
        ways.append([(start, end, judged[0], max(judged[1] - np.log(2), 0)) for start, end, judged in found if judged])
    return max(ways, key=lambda way: max((evidence for *_, evidence in way), default=-1))


def suspects(text: str, known: list[tuple[int, int, int]], ordinary: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int, int, int]]:
    """``(start, end, length class, evidence)`` of long tokens outside known secrets.

    ``evidence`` grows as fewer ordinary texts look at least as random.
    """
    found = []
    starts = [start for start, _, _ in known]
    # How far the known secrets up to each one reach.
    reach = [0, *accumulate((end for _, _, end in known), max)]
    for m in TOKEN.finditer(text):
        if reach[bisect_left(starts, m.end())] > m.start():
            continue
        token = m[0].rstrip("=")
        if encoding_of(token):
            judged = _evidence(token, ordinary)
            parts = [(0, len(m[0]), *judged)] if judged else []
        else:
            parts = _cut_evidence(token, ordinary)
        found += [(m.start() + start, m.start() + end, level, int(evidence / EVIDENCE_STEP)) for start, end, level, evidence in parts]
    return found


def _scanned(docs: DataFrame, ordinary: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(ordinary)
    known_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    more_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("level", pa.int32()), ("evidence", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, more = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = known_secrets(text)
                known.append([dict(zip(("start", "kind", "end"), span)) for span in spans])
                more.append([dict(zip(("start", "end", "level", "evidence"), s)) for s in suspects(text, spans, table.value)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, known_type), pa.array(more, more_type)],
                                             names=["doc_id", "known", "suspects"])

    return docs.mapInArrow(scan, "doc_id long, known array<struct<start: long, kind: int, end: long>>, "
                                 "suspects array<struct<start: long, end: long, level: int, evidence: int>>")


def needed_evidence(scanned: DataFrame, false_share: float = FALSE_SHARE) -> list[int | None]:
    """For each length class the least evidence that counts as a secret, None if none does."""
    counts = scanned.select(F.explode("suspects").alias("s")).groupBy("s.level", "s.evidence").count().collect()  # bounded by classes and steps
    limits = [None] * len(LENGTHS)
    for level in range(len(LENGTHS)):
        found = sorted(((row["evidence"], row["count"]) for row in counts if row["level"] == level), reverse=True)
        total, seen = sum(n for _, n in found), 0
        for evidence, n in found:
            seen += n
            if np.exp(-evidence * EVIDENCE_STEP) * total <= false_share * seen:
                limits[level] = evidence
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``known`` and ``spans`` of every row: arrays of (start, kind, end), in order.

    ``kind`` is a position in ``KINDS``; offsets count code points, the end is
    exclusive. ``spans`` holds the known secrets and the random tokens. Null and
    empty texts have none. Repeated rows are all returned; an empty table gives
    an empty result; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    scanned = _scanned(rows, ordinary_departures(docs.sparkSession, letter_pairs(rows))).checkpoint()
    limits = F.array(*[F.lit(limit).cast("int") for limit in needed_evidence(scanned)])
    random = F.transform(F.filter("suspects", lambda s: s["evidence"] >= F.get(limits, s["level"])),
                         lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end")))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def written(spans: str) -> Column:
    """The spans of a column as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
