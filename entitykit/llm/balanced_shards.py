"""Shards of nearly equal bytes, cut by a histogram sort.

Rows are ordered by a hash of their text, so that copies of one text come together, then by
a hash of their id.  A shard is a range of that order.  Each round counts the bytes below
candidate boundaries over all partitions at once and looks closer only where a cut is still
out of tolerance; the documents themselves move once, when all cuts are known.

A group of copies is cut only if it is too large for the tolerance, and then between its
ids: one text that holds a third of all rows fills several shards evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitykit.session import stage

SHARDS = 16
TOLERANCE = 0.001  # of the bytes of one shard
PROBES = 1024  # candidate boundaries for each open range and round
ROWS_PER_PART = 200_000
TOP = (1 << 63) - 1


@dataclass(frozen=True)
class Range:
    """Keys that hold a cut: a range of text hashes, or of id hashes below one text hash."""

    low: int
    high: int
    text: int | None = None

    def holds(self, text: Column, row: Column) -> Column:
        if self.text is None:
            return text.between(self.low, self.high)
        return (text == self.text) & row.between(self.low, self.high)

    def probe(self, text: Column, row: Column) -> Column:
        """The number of the candidate boundary at or below a key."""
        at = (text if self.text is None else row) - F.lit(self.low)
        return F.floor(at / F.lit(float(self.high - self.low + 1)) * PROBES).cast("int")

    def cut(self, at: int) -> tuple[int, int]:
        """The key ``(text, row)`` at which a shard starts."""
        return (at, 0) if self.text is None else (self.text, at)


def _counted(keys: DataFrame, ranges: list[Range]) -> dict[int, list]:
    """Per range its occupied probes in order: bytes, smallest and largest key, and id hashes."""
    text, row = F.col("text"), F.col("row")
    number = probe = value = None
    for i, r in enumerate(ranges):
        held, at = r.holds(text, row), text if r.text is None else row
        if number is None:
            number, probe, value = F.when(held, i), F.when(held, r.probe(text, row)), F.when(held, at)
        else:
            number, probe, value = number.when(held, i), probe.when(held, r.probe(text, row)), value.when(held, at)
    counts = (
        keys.select(number.alias("range"), probe.alias("probe"), value.alias("at"), "row", "size")
        .where("range is not null").groupBy("range", "probe")
        .agg(F.sum("size").alias("bytes"), F.min("at").alias("first"), F.max("at").alias("last"),
             F.min("row").alias("low"), F.max("row").alias("high"))
    )
    found: dict[int, list] = {i: [] for i in range(len(ranges))}
    for r in sorted(counts.collect(), key=lambda r: (r["range"], r["probe"])):
        found[r["range"]].append(r)
    return found


def find_cuts(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The keys at which shards 1 to ``shards - 1`` start, for ``keys (text, row, size)``.

    At most ``PROBES`` counts for each open cut reach the driver in a round, whatever the
    number of rows.  A cut ends within ``tolerance`` or beside a key that cannot be divided.
    """
    whole = Range(0, TOP)
    wanted: dict[int, tuple[Range, int]] = {i: (whole, 0) for i in range(1, shards)}
    cuts: list[tuple[int, int]] = []
    total = None
    while wanted:
        ranges = list(dict.fromkeys(r for r, _ in wanted.values()))
        counted = _counted(keys, ranges)
        if total is None:
            total = sum(c["bytes"] for c in counted[0])
            if not total:
                return []
        still = {}
        for i, (held, below) in wanted.items():
            goal = total * i / shards
            for c in counted[ranges.index(held)]:
                if below + c["bytes"] >= goal:
                    break
                below += c["bytes"]
            before, after = goal - below, below + c["bytes"] - goal
            one_text = c["first"] == c["last"]
            if min(before, after) <= tolerance * total / shards or one_text and (held.text is not None or c["low"] == c["high"]):
                cuts.append(held.cut(c["first"] if before <= after else c["last"] + 1))
            elif one_text:
                still[i] = Range(c["low"], c["high"], c["first"]), below
            else:
                still[i] = Range(c["first"], c["last"], held.text), below
        wanted = still
    return sorted(cuts)


def _free(name: str, taken: list[str]) -> str:
    while name.lower() in taken:
        name += "_"
    return name


def balanced_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs (doc_id, text, ...)`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus one, and every shard gets nearly the same
    sum of it.  ``slot`` numbers the rows of a shard from 0 without gaps, in random order.
    Null texts count as empty.  Rows that repeat both text and id stay together.  Columns of ``docs`` named like
    the three new ones are replaced; all others, and every row, are kept.  The rows are left
    dealt by shard, ready for ``write.partitionBy("shard")``.
    """
    docs = docs.drop("size", "shard", "slot")
    taken = [c.lower() for c in docs.columns]
    text, row, part, start = (_free(c, taken) for c in ("_text", "_row", "_part", "_start"))
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        "*", (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(body), 1).alias(text), F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias(row),
    )
    keys = stage(keyed.select(F.col(text).alias("text"), F.col(row).alias("row"), "size"), "shard-keys")
    cuts = find_cuts(keys, shards, tolerance)
    # a shard is numbered part by part, so that no task has to hold a whole one
    parts = max(1, keys.count() // (shards * ROWS_PER_PART))

    def placed(text: Column, row: Column) -> list[Column]:
        shard = F.lit(0)
        for t, r in cuts:
            shard = shard + F.when((text > t) | (text == t) & (row >= r), 1).otherwise(0)
        return [shard.alias("shard"), F.floor(row / F.lit(float(1 << 63)) * parts).cast("int").alias(part)]

    counts = keys.select(*placed(F.col("text"), F.col("row"))).groupBy("shard", part).count()
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    within = Window.partitionBy("shard", part).orderBy(row, text)
    return (
        keyed.select("*", *placed(F.col(text), F.col(row))).join(starts, ["shard", part])
        .withColumn("slot", F.col(start) + F.row_number().over(within) - 1)
        .select(*docs.columns, "size", "shard", "slot")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document of the corpus, with a checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
