"""Scores separate held-out documents, and odd texts get a score as well."""

import os

from pyspark.sql import functions as F

from entitykit.llm import classifiers as C


def held_out_accuracy(spark, scored, root, label):
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    right = F.avg((F.col("predicted") == F.col(label)).cast("double"))
    return scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(right.alias("share")).collect()


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    for score, label in ((C.score_quality, "quality"), (C.score_toxicity, "toxic")):
        shares = held_out_accuracy(spark, score(spark, root), root, label)
        assert len(shares) == 2 and all(r.share >= 0.9 for r in shares), (label, shares)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["good words here", "bad insult", None, "", "x" * 300_000, "a b"] * 3)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("quality"), (F.col("doc_id") % 6 == 1).cast("int").alias("toxic"))
    for scorer, default in ((C.quality_scorer, 1.0), (C.toxicity_scorer, 0.0)):
        scores = [r[0] for r in docs.select(scorer(docs, labels)(F.col("text"))).collect()]
        assert len(scores) == 18 and all(0 <= s <= 1 for s in scores)
        assert docs.select(scorer(docs, labels.where("false"))(F.col("text"))).distinct().collect()[0][0] == default
