"""Quality and toxicity scores of whole documents, learned from a table of labels.

Both classifiers are fitted on a bounded sample of labelled documents (``SAMPLE_PER_CLASS``
of either class, none longer than ``SAMPLE_CHARS``) and then score every document where it
lies, without a shuffle.  A null or empty text is scored like any other and gets a defined
score.  Without labels of both classes nothing can be learned: then every document counts as
good and none as toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.llm import byte_cnn, factorization
from entitykit.llm.labelled import crc_remainder, labelled_sample

SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 20_000
THRESHOLD = 0.3

Scores = Callable[[Column], Column]


def every_label(doc_id: Column) -> Column:
    return F.lit(True)


def quality_scorer(docs: DataFrame, labels: DataFrame, usable: Scores = every_label) -> Scores:
    """A column function giving the probability that a text is of good quality.

    A byte-level convolutional network is learned from ``labels.quality``, using only ids
    for which ``usable`` holds.
    """
    texts, values = labelled_sample(docs, labels, "quality", usable, SAMPLE_PER_CLASS, SAMPLE_CHARS)
    if len(set(values)) < 2:
        return lambda text: F.lit(1.0)
    model = docs.sparkSession.sparkContext.broadcast(byte_cnn.fit(texts, values))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(byte_cnn.score(model.value, batch.tolist()))

    return score


def toxicity_scorer(docs: DataFrame, labels: DataFrame, usable: Scores = every_label) -> Scores:
    """A column function giving the probability that a text is toxic.

    A factorization machine over hashed terms is learned from ``labels.toxic``, using only
    ids for which ``usable`` holds.
    """
    texts, values = labelled_sample(docs, labels, "toxic", usable, SAMPLE_PER_CLASS, SAMPLE_CHARS)
    if len(set(values)) < 2:
        return lambda text: F.lit(0.0)
    model = docs.sparkSession.sparkContext.broadcast(factorization.fit(texts, values))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = factorization.Scorer(model.value)
        for batch in batches:
            yield pd.Series(scorer.score(batch.tolist()))

    return score


def _judged(docs: DataFrame, score: Scores, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out of the fit."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    return _judged(docs, quality_scorer(docs, labels, lambda i: crc_remainder(i, 5) != 0), held_out)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out of the fit."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    return _judged(docs, toxicity_scorer(docs, labels, lambda i: crc_remainder(i, 4) != 2), held_out)
