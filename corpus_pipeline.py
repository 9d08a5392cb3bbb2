"""Turns the raw documents of a corpus into training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with the
columns of ``docs``; the last returns the place of every document in the sequences.  A stage
works on all that its predecessor kept.  ``root`` holds the tables; the classifiers learn
from ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.llm import classifiers, near_duplicates, packing, personal_data
from entitykit.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    score = classifiers.quality_scorer(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(score(F.col("text")) >= classifiers.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the toxicity classifier marks."""
    score = classifiers.toxicity_scorer(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(score(F.col("text")) < classifiers.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates.

    Documents without an id stay.  Rows that share an id are one document, so one of them stays.
    """
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    # written first: once Spark knows how few these are, it need not move the documents to join them
    repeated = stage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(single).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), f"corpus-{name}")
    return docs
