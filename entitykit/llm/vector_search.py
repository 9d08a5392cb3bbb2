"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves, and each half has a codebook of its own.  A cell of the index
is a pair of centroids, one per half.  A query visits the cells from the largest summed inner
product down until it has seen enough entries; those are scored exactly on
the original vectors.  What counts is how large products in a cell can get, so the spread of its
vectors is added to those of its centroids: a few long vectors may be the nearest of all.  Equal vectors are indexed and searched once, so a vector that a third
of all rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitykit.session import stage

SAMPLE_ROWS = 10_000  # the codebooks are fitted on at most so many distinct vectors
ENTRIES_PER_CELL = 4
MOST_CENTROIDS = 256  # of each half
SPREADS = 2  # how many standard deviations above its centroid a cell is judged
SEEN_SHARE = 0.6
BLOCK_ROWS = 50_000
BLOCK_VALUES = 6_400_000  # blocks of long vectors hold fewer rows
QUERY_GROUP = 64  # queries that are scored together
NEIGHBOURS = 20
QUERY_EVERY = 20


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(vectors: np.ndarray, size: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means centroids of some vectors."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(size, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(vectors, centroids)
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, vectors)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def spreads(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per centroid the standard deviation of its vectors from it, along any one direction."""
    own = nearest(vectors, centroids)
    squares = ((vectors - centroids[own]) ** 2).mean(axis=1)
    return np.sqrt(np.bincount(own, squares, len(centroids)) / np.maximum(np.bincount(own, minlength=len(centroids)), 1))


def reach(vector: np.ndarray, centroids: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The large inner products that half a query may have near each centroid."""
    return centroids @ vector + SPREADS * np.linalg.norm(vector) * spread


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
    """Which cells to visit, by ascending ``first[i] + second[j]``, until they hold ``wanted`` entries.

    Each step takes a sixteenth of a row of cells, in the order of its first one.  Returned are
    how many steps each row ``i`` is visited and in which step of a row each ``j`` comes: cell
    ``(i, j)`` is visited if ``steps[j] < depths[i]``.
    """
    order = np.argsort(second, kind="stable")
    width = 1 + len(order) // 16
    heads = np.arange(0, len(order), width)
    held = np.add.reduceat(counts.reshape(len(first), -1)[:, order], heads, axis=1)
    visits = np.argsort((first[:, None] + second[order[heads]]).ravel(), kind="stable")
    taken = visits[: np.searchsorted(np.cumsum(held.ravel()[visits]), wanted) + 1]
    steps = np.empty(len(order), dtype=np.uint8)
    steps[order] = np.arange(len(order)) // width
    return np.bincount(taken // len(heads), minlength=len(first)).astype(np.uint8), steps


def best_of_block(vectors: np.ndarray, keys: np.ndarray, cells: np.ndarray, queries: np.ndarray, visits: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(scores, keys)`` of the ``k`` nearest visited entries of a block, for each query.

    Entries stand in ascending order of ``keys``.  The k-th largest of the best scores of groups
    of entries bounds the k-th best score, so few entries are sorted.
    """
    size = visits.shape[1] // 2
    first, second = cells // size, cells % size
    groups = np.arange(0, len(vectors), max(1, min(64, len(vectors) // (4 * k))))
    for low in range(0, len(queries), QUERY_GROUP):
        scores = queries[low : low + QUERY_GROUP] @ vectors.T
        for query, visit, own in zip(queries[low:], visits[low:], scores):
            own[visit[size:][second] >= visit[:size][first]] = -np.inf
            most = np.maximum.reduceat(own, groups)
            least = np.partition(most, -k)[-k] if len(most) >= k else -np.inf
            near = np.flatnonzero((own >= least - 1e-9 * abs(least)) & (own > -np.inf)) if np.isfinite(least) else np.flatnonzero(own > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)
            top = np.lexsort((keys[near], -exact))[:k]
            yield exact[top], keys[near[top]]


def search(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, share: float = SEEN_SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found of each query.

    ``vectors (vec_id, embedding)`` are both the entries and, where ``is_query`` holds, the
    queries; a query is no candidate of its own.  ``share`` of all distinct vectors is seen
    by each query: lower it where the vectors form clear groups.  Ties go to the smaller id.
    Vectors of each length are searched by themselves.  Those that are not ``usable`` or
    without an id take no part.
    """
    # vectors of floats stay so until they are multiplied, which halves what is moved
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("embedding")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    lengths = sorted(r[0] for r in rows.select(F.size("embedding")).distinct().collect())
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, [
        _search_length(rows.where(F.size("embedding") == length), length, is_query, k, share) for length in lengths
    ])


def _search_length(rows: DataFrame, length: int, is_query: Column, k: int, share: float) -> DataFrame:
    """``search`` among usable vectors of one length."""
    # of equal vectors only the k + 1 smallest ids can be among the nearest
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kind = rows.schema["embedding"].dataType.simpleString()
    entries = stage(
        rows.withColumn("n", place).where(F.col("n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("key", F.col("ids")[0]),
        "vector-entries",
    )
    total = entries.count()
    half = max(1, length // 2)
    sample = np.array(entries.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).toPandas()["embedding"].tolist(), dtype=np.float64)
    size = int(min(MOST_CENTROIDS, max(1, (total / ENTRIES_PER_CELL) ** 0.5)))
    halves = (slice(None, half), slice(half, None))
    books = [fit_codebook(sample[:, h], size) for h in halves]
    around = [spreads(sample[:, h], book) for h, book in zip(halves, books)]

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = np.array(part["embedding"].tolist(), dtype=np.float64).reshape(len(part), -1)
            first, second = (nearest(x[:, h], book) for h, book in zip(halves, books))
            part["cell"] = first * size + second
            yield part

    placed = stage(entries.mapInPandas(assign, f"embedding {kind}, ids array<bigint>, key bigint, cell int"), "vector-cells")
    counts = np.zeros(size * size, dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared rows
        counts[r["cell"]] = r["count"]
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // length))
    entry_blocks = -(-total // block_rows)

    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asked = asked.join(placed.select("embedding", "key"), "embedding").select("query_id", "key")
    searched = placed.join(asked.select("key").distinct(), "key", "left_semi").select("key", "embedding")
    query_blocks = -(-searched.count() // block_rows) or 1

    def visit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for vector in part["embedding"]:
                x = np.asarray(vector, dtype=np.float64)
                far = [-reach(x[h], book, spread) for h, book, spread in zip(halves, books, around)]
                found.append(b"".join(v.tobytes() for v in visited_cells(*far, counts, share * total)))
            part["visits"] = found
            yield part

    def copies(blocks: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")

    # a query goes once to every block of entries, with two bytes for each centroid that tell its cells
    visits = searched.mapInPandas(visit, f"key bigint, embedding {kind}, visits binary").select(
        "key", "embedding", "visits", copies(entry_blocks, "entry_block"), block(query_blocks).alias("query_block")
    )
    held = placed.select("key", "embedding", "cell", block(entry_blocks).alias("entry_block"), copies(query_blocks, "query_block"))

    def matrix(rows: pa.Table) -> np.ndarray:
        return pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64).reshape(len(rows), length)

    def rerank(queries: pa.Table, own: pa.Table) -> pa.Table:
        """The best entries of one block for each query."""
        keys, scores, entries = queries["key"].to_numpy(), [np.empty(0)], [np.empty(0, np.int64)]
        if len(keys) and len(own):
            own = own.sort_by("key")
            seen = np.frombuffer(b"".join(queries["visits"].to_pylist()), np.uint8).reshape(len(keys), -1)
            for near, found in best_of_block(matrix(own), own["key"].to_numpy(), own["cell"].to_numpy(), matrix(queries), seen, k + 1):
                scores.append(near)
                entries.append(found)
        else:
            keys = keys[:0]
        return pa.table({"key": np.repeat(keys, [len(e) for e in entries[1:]]), "score": np.concatenate(scores), "entry": np.concatenate(entries)})

    by = ["entry_block", "query_block"]
    parts = visits.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(rerank, "key bigint, score double, entry bigint")
    # a query has at most k + 1 entries per block
    nearest_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "entry")))
    best = parts.groupBy("key").agg(F.slice(nearest_first, 1, k + 1).alias("best")).select("key", F.explode("best").alias("b"))
    members = best.join(placed.select(F.col("key").alias("entry"), "ids"), F.col("b.entry") == F.col("entry")).select(
        "key", "b.far", F.explode("ids").alias("vec_id")
    )
    order = Window.partitionBy("key").orderBy("far", "vec_id")
    cut = members.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = cut.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "far"))).alias("near"))
    own = asked.join(lists, "key").select(
        "query_id", F.posexplode(F.slice(F.filter("near", lambda v: v["vec_id"] != F.col("query_id")), 1, k)).alias("at", "v")
    )
    return own.select("query_id", (F.col("at") + 1).alias("rank"), "v.vec_id", (-F.col("v.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return search(vectors, F.col("vec_id") % QUERY_EVERY == 0)
