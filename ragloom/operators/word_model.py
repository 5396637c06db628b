"""A text generator that learns from examples which words go with which answer.

It is a naive Bayes model over the words of a prompt, context included: for each
word and answer it keeps how much more often the word occurs with that answer
than overall. Fitting is one distributed count over the training texts; the
fitted table is small, is saved as Parquet and sent to the tasks that generate.
Before it has learned anything, the generator answers from cue words alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.models import KeywordGenerator

# Most words the model keeps: those seen in most training texts.
VOCABULARY = 50_000
PRIOR_TEXTS = 5.0
_WORD = r"[\p{L}\p{N}]+"
_WORDS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class WordGenerator(KeywordGenerator):
    """Answers with the class whose words a prompt has; ``weights`` maps words to a log weight per answer."""

    answers: tuple[str, ...] = ()
    priors: tuple[float, ...] = ()
    weights: dict[str, tuple[float, ...]] = field(default_factory=dict, hash=False)
    name: str = "words-tuned"

    def answer(self, prompt: str) -> str:
        if not self.answers:
            return super().answer(prompt)
        known = [self.weights[word] for word in set(_WORDS.findall(prompt.lower())) if word in self.weights]
        scores = [prior + sum(word[i] for word in known) for i, prior in enumerate(self.priors)]
        return self.answers[scores.index(max(scores))]


def learn_words(texts: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """``word``, ``answer`` and ``weight`` from training texts (``prompt``, ``answer``).

    A weight is the log of how much the word raises the answer's share. The
    row without a word holds the log of that share over all texts.
    """
    sizes = texts.groupBy("answer").count().collect()  # one row per answer
    total = sum(row["count"] for row in sizes)
    shares = [(row["answer"], row["count"] / total) for row in sizes]
    priors = texts.sparkSession.createDataFrame([(None, answer, math.log(share)) for answer, share in shares],
                                                "word string, answer string, weight double")
    if not shares:
        return priors
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("prompt", F.lit(""))), F.lit(_WORD), F.lit(0)))
    counts = [F.count_if(F.col("answer") == F.lit(answer)) for answer, _ in shares]
    seen = (texts.select("answer", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count("*").alias("texts"), F.array(*counts).alias("counts"))
            .where("texts > 1").orderBy(F.desc("texts"), "word").limit(vocabulary))
    # Each word starts from the overall shares, worth PRIOR_TEXTS texts, so a rare word says little.
    weights = F.array(*[F.struct(F.lit(answer).alias("answer"), F.log(
        (F.col("counts")[i] + PRIOR_TEXTS * share) / (F.col("texts") + PRIOR_TEXTS) / share).alias("weight"))
        for i, (answer, share) in enumerate(shares)])
    return seen.select("word", F.explode(weights).alias("w")).select("word", "w.*").unionByName(priors)


def load_generator(spark: SparkSession, path: str) -> WordGenerator:
    """The generator saved at ``path``; at most ``VOCABULARY`` words per answer are read."""
    rows = spark.read.parquet(path).collect()
    priors = {row["answer"]: row["weight"] for row in rows if row["word"] is None}
    answers = tuple(sorted(priors, key=lambda answer: (-priors[answer], answer)))
    weights: dict[str, list[float]] = {}
    for row in rows:
        if row["word"] is not None:
            weights.setdefault(row["word"], [0.0] * len(answers))[answers.index(row["answer"])] = row["weight"]
    return WordGenerator(answers=answers, priors=tuple(priors[a] for a in answers),
                         weights={word: tuple(values) for word, values in weights.items()})
