"""A text classifier from prompt to class, trained and served with Spark ML.

This is the trainable model of the engine: prompts are split into word
tokens, hashed into term counts and fed to a multinomial naive Bayes model.
Training is one distributed aggregation over the training rows, and the
fitted pipeline is saved and reloaded like any Spark ML model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.labels import SCORED_LABELS, clean_class
from ragloom.operators.split import stratified_split

FEATURES = 1 << 18


def labelled_prompts(examples: DataFrame) -> DataFrame:
    """Examples with a prompt and a class among the scored labels: ``example_id, prompt, truth``."""
    cleaned = clean_class(F.col("class"))
    return (examples.where(F.col("prompt").isNotNull() & cleaned.isin(*SCORED_LABELS))
            .select("example_id", "prompt", cleaned.alias("truth")))


def split_prompts(examples: DataFrame) -> DataFrame:
    """Labelled prompts with ``split`` (test 20%, stratified by class)."""
    return stratified_split(labelled_prompts(examples), "truth", "example_id")


def label_pipeline(text_col: str = "prompt", label_col: str = "truth") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        RegexTokenizer(inputCol=text_col, outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURES),
        NaiveBayes(featuresCol="tf", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def fit(train: DataFrame) -> PipelineModel:
    return label_pipeline().fit(train)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame, out_col: str = "prediction_label") -> DataFrame:
    """Rows with the model's class name in ``out_col``."""
    labels = model.stages[0].labels
    label_col = model.stages[0].getInputCol()
    if label_col not in rows.columns:
        rows = rows.withColumn(label_col, F.lit(None).cast("string"))
    scored = model.transform(rows.drop("label") if "label" in rows.columns else rows)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn(out_col, F.element_at(names, F.col("prediction").cast("int") + 1))


def majority_class(train: DataFrame, label_col: str = "truth") -> str:
    """The most frequent class of the training rows, ties by name."""
    row = (train.groupBy(label_col).count()
           .orderBy(F.col("count").desc(), F.col(label_col)).first())
    return row[label_col]
