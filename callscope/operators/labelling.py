"""Learns labels from labelled transcripts, so that a new label needs examples and no word list.

One classifier for each kind of label, topic and sentiment, is fitted by Spark on hashed words. A part of the texts,
chosen by their hash, is never learned from and shows how often the learned labels agree with the given ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import text as tx

FEATURES = 2**16


def is_held_out(text: Column | str = "transcription_text") -> Column:
    """Whether a text is kept for measuring: three in sixteen are."""
    return F.md5(text).rlike("^[012]")


def examples(enriched: DataFrame, kind: str, labels: Sequence[str]) -> DataFrame:
    """Texts with a clean label of the list: columns transcription_text and label."""
    return enriched.select("transcription_text", tx.clean_label(F.col(kind), labels).alias("label")).filter(
        "transcription_text IS NOT NULL AND label IS NOT NULL")


def learn_labels(known: DataFrame) -> PipelineModel | None:
    """A classifier of texts fitted on `examples` that are not held out, or None if there are none."""
    known = known.filter(~is_held_out())
    if known.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="label", outputCol="label_number", stringOrderType="alphabetAsc", handleInvalid="skip"),
        RegexTokenizer(inputCol="transcription_text", outputCol="label_words", pattern="[\\p{L}\\p{Nd}]+", gaps=False),
        HashingTF(inputCol="label_words", outputCol="label_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="label_number", featuresCol="label_features", predictionCol="label_found",
                           rawPredictionCol="label_raw", probabilityCol="label_chances", family="multinomial",
                           regParam=0.02, elasticNetParam=0.9, maxIter=25)]
    return Pipeline(stages=stages).fit(known)


def label_texts(rows: DataFrame, model: PipelineModel | None, column: str) -> DataFrame:
    """Adds the learned label of transcription_text as `column`; null without a model."""
    if model is None:
        return rows.withColumn(column, F.lit(None).cast("string"))
    names = F.array(*[F.lit(label) for label in model.stages[0].labels])
    found = PipelineModel(model.stages[1:]).transform(rows)
    return found.select(*rows.columns, names[F.col("label_found").cast("int")].alias(column))


def agreement(known: DataFrame, model: PipelineModel | None, kind: str) -> DataFrame:
    """How many held-out examples there are, and which share of them gets the label they were given."""
    found = label_texts(known.filter(is_held_out()), model, "learned")
    return found.agg(F.count("*").alias("n_held_out"),
                     F.avg((F.coalesce(F.col("learned") == F.col("label"), F.lit(False))).cast("double"))
                     .alias("agreement")).select(F.lit(kind).alias("kind"), "n_held_out", "agreement")
