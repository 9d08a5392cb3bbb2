"""Groups of near-duplicate documents, found by min-max hashing and confirmed on full sets.

A document's set holds its distinct shingles of five words.  Each permutation of the
shingles gives two signature values, the smallest and the largest, so the signature needs
half the hash evaluations of plain min-hashing.  Bands of ``BAND`` values name buckets.
Documents that share a bucket are gathered into neighbourhoods, and within those the full
sets decide which documents are linked.

No pair list is ever built: a bucket gives one edge per member, to a member chosen by hash,
and the exact comparison gives one row per document of a linked group.  Copies of one set
count as one document until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.llm.shingles import PERMUTATIONS, batches, min_max_signatures, mix, shingle_sets
from entitykit.plans.clusters import connected_components
from entitykit.session import stage

SIMILAR_PERCENT = 75
BAND = 5
NEIGHBOUR = 0.5  # least estimated similarity of two documents of one neighbourhood
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1 << 20
COLUMNS = 1 << 13


def set_prints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, digest, signature)`` of every row of ``docs (doc_id, text)``.

    Equal digests mean equal sets.  Null texts and texts without words have an empty set.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column("text").to_pylist()
            for a, b in batches(texts):
                values, bounds = shingle_sets(texts[a:b])
                sizes = np.diff(bounds)
                digests = np.zeros((len(sizes), 2), dtype=np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    digests[full, 0] = np.add.reduceat(mix(values), bounds[full])
                    digests[full, 1] = np.add.reduceat(mix(~values), bounds[full])
                signatures = min_max_signatures(values, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id")[a:b], pa.array(sizes),
                        pa.array([x.tobytes() for x in digests], pa.binary()),
                        pa.array([x.tobytes() for x in signatures], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_shingles bigint, digest binary, signature binary")


def _similar(edges: DataFrame) -> DataFrame:
    """The edges whose two signatures agree in a share of ``NEIGHBOUR`` values or more."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            a, b = (
                np.frombuffer(b"".join(part.column(c).to_pylist()), dtype=np.uint16).reshape(-1, 2 * PERMUTATIONS)
                for c in ("signature", "hub_signature")
            )
            near = pa.array((a == b).mean(axis=1) >= NEIGHBOUR)
            yield part.select(["member", "hub"]).filter(near)

    kind = edges.schema["member"].dataType.simpleString()
    return edges.mapInArrow(run, f"member {kind}, hub {kind}")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """``(member, label)``: groups of ``sets (member, signature)`` outside of which no link is.

    Two sets of similarity 0.75 miss each other in every bucket about twice in 100,000 times.
    """
    width = 2 * BAND
    bands = sets.select(
        "member",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(2 * PERMUTATIONS // BAND - 1)),
            lambda b: F.xxhash64(b, F.substring("signature", b * width + 1, F.lit(width))),
        )).alias("bucket"),
    )
    # the hub is another member in each bucket, so that it tells more than one fixed document would
    hubs = (
        bands.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("member", "bucket").alias("h"), "member")).alias("hub"), F.count("*").alias("n"))
        .where("n > 1").select("bucket", F.col("hub.member").alias("hub"))
    )
    edges = bands.join(hubs, "bucket").where("member != hub").select("member", "hub").distinct()
    signed = edges.join(sets, "member").join(
        sets.select(F.col("member").alias("hub"), F.col("signature").alias("hub_signature")), "hub"
    )
    near = stage(_similar(signed.select("member", "hub", "signature", "hub_signature")), "duplicate-edges")
    return connected_components(
        near.select(F.col("hub").alias("group"), "member").unionByName(near.select(F.col("hub").alias("group"), F.col("hub").alias("member")))
    )


def linked_groups(texts: list[bytes | None], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each text the position of the first text that it is linked to, directly or not.

    Texts are linked if the shared part of their shingle sets is at least ``percent`` of the
    union; all pairs are compared, in numpy, over columns of shared shingles.
    """
    values, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(texts), min(COLUMNS, int(column[b - 1]) - start + 1)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    linked = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (sizes > 0)[:, None] & (sizes > 0)
    np.fill_diagonal(linked, True)
    label = np.arange(len(texts))
    while True:
        lower = np.where(linked, label, len(texts)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def confirmed_links(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``(group, member)``: documents linked on their full sets, within neighbourhoods.

    ``near (member, label, n_shingles)`` gives the neighbourhoods.  One that is too large for
    a task is cut into blocks by hash, and every two blocks meet in a task of their own.
    """
    blocks = near.groupBy("label").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).cast("int").alias("blocks")
    )
    placed = (
        near.join(blocks, "label")
        .withColumn("block", F.pmod(F.hash("member"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or other != block")
        .select("member", "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    texts = docs.select(F.col("doc_id").alias("member"), F.col("text").cast("binary").alias("text"))
    kind = near.schema["member"].dataType.simpleString()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("member", ignore_index=True)
        first = linked_groups(rows["text"].tolist())
        found = pd.DataFrame({"group": rows["member"].to_numpy()[first], "member": rows["member"]})
        return found[np.bincount(first, minlength=len(first))[first] > 1]

    return texts.join(placed, "member").groupBy("label", "low", "high").applyInPandas(run, f"group {kind}, member {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest id that a document reaches over links, its own included;
    ``kept`` marks the document that stands for its component.  Documents with an empty set,
    and rows without an id, are linked with nothing and kept.  Rows that share an id are one
    document.
    """
    prints = stage(set_prints(docs), "duplicate-prints")
    sets = prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    ).select("digest", F.col("first.doc_id").alias("member"), "first.n_shingles", "first.signature")
    near = neighbourhoods(sets.select("member", "signature"))
    sized = near.join(sets.select("member", "n_shingles"), "member")
    linked = connected_components(confirmed_links(docs, sized))
    places = sets.select("digest", "member").join(linked, "member", "left").select(
        "digest", F.coalesce("label", "member").alias("label")
    )
    return (
        prints.select("doc_id", "n_shingles", "digest").join(places, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate groups of the corpus."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
