"""Best-fit packing of documents into training sequences, with conflicts between documents.

A bin is one training sequence of ``CAPACITY`` bytes.  No bin holds two documents of one
source, nor two copies of one text, so that a sequence never repeats itself.  Documents
longer than a bin are cut into pieces without loss; pieces of one document conflict too.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 8192
ROWS_PER_SHARD = 2048

PLACED = "doc_id string, piece int, start bigint, size bigint, bin_id string, offset bigint"


def text_cluster(text: Column) -> Column:
    """The same number for texts that differ only in case, punctuation or white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+", " "))


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of every item, given in the order in which they are to be placed.

    Bins are ordered by the room they have left.  The search starts at the smallest room
    that holds the item and goes on to the next larger one until a bin is found whose
    bitmaps hold neither the item's source nor its cluster; without one, a bin is opened.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    times = pd.Series(clusters, dtype="object").value_counts()
    cluster_bit = {c: 1 << i for i, c in enumerate(times.index[times > 1])}
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        own_source, own_cluster = (source_bit[source], cluster_bit.get(cluster, 0)) if size else (0, 0)
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (
            held[rooms[at][1]][0] & own_source or held[rooms[at][1]][1] & own_cluster
        ):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= own_source
        held[number][1] |= own_cluster
        placed.append((number, capacity - room))
        if room > size:
            insort(rooms, (room - size, number))
    return placed


def pack(items: DataFrame, capacity: int = CAPACITY, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Places ``items (doc_id, size, source, cluster)`` into bins of ``capacity``.

    Returns a row for each piece of a document: ``piece`` numbers them, ``start`` and
    ``size`` are its range in the document, ``bin_id`` names its bin and ``offset`` its
    place there.  Items are dealt by a hash of their rows to shards of about
    ``rows_per_shard`` pieces, which are packed independently: a hot source or a large group
    of copies spreads evenly over them, and a task never holds more than a few shards.
    Items of null or zero size take no room and conflict with nothing; a null source or
    cluster is one like any other.  Rows repeated in the input are placed as often as they
    occur.
    """
    id_type = items.schema["doc_id"].dataType
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    pieces = (
        items.select(
            F.col("doc_id").cast("string"), size.alias("whole"),
            F.col("source").cast("string"), F.col("cluster").cast("string"),
        )
        .withColumn("pieces", F.greatest(F.ceil(F.col("whole") / capacity), F.lit(1)).cast("int"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("size", F.least(F.col("whole") - F.col("start"), F.lit(capacity)))
    )
    total = items.agg(F.sum(F.greatest(F.ceil(size / capacity), F.lit(1)))).first()[0] or 0
    shards = max(1, -(-total // rows_per_shard))
    # the pieces of a document go to different shards, so a very long one crowds none of them
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        found = best_fit(rows["size"].tolist(), rows["source"].tolist(), rows["cluster"].tolist(), capacity)
        rows["bin_id"] = [f"{key[0]}-{number}" for number, _ in found]
        rows["offset"] = [offset for _, offset in found]
        return rows[["doc_id", "piece", "start", "size", "bin_id", "offset"]]

    placed = dealt.drop("whole", "pieces").groupBy("shard").applyInPandas(place, PLACED)
    return placed.withColumn("doc_id", F.col("doc_id").cast(id_type))


def pack_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Packs ``docs (doc_id, text, source)`` by the length of their UTF-8 text.

    Exact copies, and texts that differ from one another only in case, punctuation or
    spacing, count as one cluster.
    """
    return pack(
        docs.select("doc_id", F.octet_length("text").alias("size"), "source", text_cluster(F.col("text")).alias("cluster")),
        capacity,
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document of the corpus in the training sequences."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
