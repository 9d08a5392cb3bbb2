"""Readers for the store, the landed feeds, the external tables and the rule tables.

Every reader declares its schema, so a scan never infers types and Catalyst can push
filters and column selections into the Parquet reader.  A table lives at
``<root>/<name>.parquet`` (a file or a folder of files, partitioned or not).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.session import spread

SCHEMAS: dict[str, str] = {
    # stored entity documents, one JSON object per line
    "kg_store": "key string, doc string",
    # hourly landings of refreshed documents
    "kg_refresh": "ds string, hour string, key string, doc string",
    # shop records keyed by the owning company's entity id
    "shop_lines": "kgid string, doc string",
    # crawled records by landing day; the record is the first tab field of line
    "crawl_lines": "ds string, line string",
    # the three external company tables
    "partner_companies": "id bigint, name string, certification int, status int",
    "crm_accounts": "id bigint, name string",
    "review_companies": "id bigint, full_name string",
    # credit-code seeds
    "code_seeds": "region string, prefix string, weight bigint, rank int, grp string",
    # file listing of hourly store backups
    "backup_listing": "path string, bytes bigint, modified timestamp_ntz",
    # rule tables
    "field_aliases": "line_no int, alias string, prop string",
    "prop_kinds": "prop string, kind string",
    "prop_vocab": "prop string, value string",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table of ``root`` with its declared schema."""
    return _scan(spark, root, name)


def read_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of JSON documents for a job that parses all of them: few files still keep all cores busy."""
    return spread(_scan(spark, root, name))


def read_partitions(
    spark: SparkSession, root: str, name: str, ds: str | None = None, hour: str | None = None
) -> DataFrame:
    """Reads one landing day, or one hour of it, of a landed table.

    The filter is on the landing columns, so it prunes Hive-style ``ds=/hour=`` folders
    and is pushed into the Parquet scan otherwise.
    """
    df = _scan(spark, root, name)
    if ds is not None:
        df = df.where(F.col("ds") == F.lit(ds))
    if hour is not None:
        df = df.where(F.col("hour") == F.lit(hour))
    return df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Reads a landed table as a stream of its files.

    A folder is streamed as it is.  A single file is streamed from its parent folder
    through a file-name filter, since a file source watches folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_rule_file(spark: SparkSession, path: str, columns: list[str], numbered: bool = False) -> DataFrame:
    """Reads a tab-separated rule file (aliases, property kinds, vocabulary) as text columns.

    A rule file is small and read whole, the last line included, whether or not it ends in
    a newline.  ``numbered`` adds ``line_no`` in file order, so that a rule defined twice
    can take its later line.
    """
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\r?\n")).alias("line_no", "line"))
    fields = F.split("line", "\t")
    rules = lines.where("line <> ''").select("line_no", *[F.get(fields, i).alias(c) for i, c in enumerate(columns)])
    return rules if numbered else rules.drop("line_no")


def read_store(spark: SparkSession, root: str, lines: str | None = None) -> DataFrame:
    """The store ``(key, doc)``: from the ``key<TAB>json`` lines of a folder, or from ``root``."""
    return read_keyed_lines(spark, lines).select("key", "doc") if lines else read_table(spark, root, "kg_store")


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``key<TAB>json`` lines back as ``(key, doc)``, with any partition columns."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    others = [c for c in raw.columns if c != "value"]
    return raw.select(parts.getItem(0).alias("key"), F.get(parts, 1).alias("doc"), *others)
