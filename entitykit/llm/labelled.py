"""Bounded samples of labelled documents, for fitting the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_remainder(doc_id: Column, parts: int) -> Column:
    """``crc32(doc_id as text) mod parts``: splits labelled documents for held-out tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Callable[[Column], Column],
    per_class: int, max_chars: int,
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of either class.

    Only ids for which ``usable`` holds are taken, in the order of a hash of the id.
    The sample exists to fit a model on the session's own process, so it is bounded
    twice: by ``per_class`` rows and by leaving out texts beyond ``max_chars``.  Rows
    without an id, a label or a text are no examples.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & usable(F.col("id"))
    )
    order = F.xxhash64("id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(
        F.col("text").isNotNull() & (F.length("text") <= max_chars)
    )
    # at most 2 * per_class ids and labels are broadcast
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["text"]))
    return [r["text"] for r in rows], [int(r["label"]) for r in rows]
