"""Writers: partitioned tables, ``key<TAB>json`` line files and the request sink.

A rerun of one day or hour replaces that partition, also by an empty result, and leaves the
others untouched (``replace_partition``).  Tables of many partitions replace those that they
write (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter


def partition_path(path: str, **values: str) -> str:
    """The folder of one partition: ``<path>/ds=2024-03-01/hour=00``."""
    return "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in values.items())])


def replace_partition(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """A writer for the folder of one partition, whose ``columns`` the folder's name holds."""
    return df.drop(*columns).write.mode("overwrite")


def _writer(df: DataFrame, partition_by: Sequence[str], files: int | None):
    if files:
        df = df.repartition(files, *partition_by) if partition_by else df.repartition(files)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), files: int | None = None) -> None:
    """Writes Parquet, replacing only the partitions present in ``df``."""
    _writer(df, partition_by, files).parquet(path)


def keyed_line(key: Column, doc_json: Column) -> Column:
    """``key<TAB>json``; ``doc_json`` is already JSON text."""
    return F.concat_ws("\t", key, doc_json)


def write_keyed_lines(
    df: DataFrame, path: str, line_col: str = "line", partition_by: Sequence[str] = (), files: int | None = None
) -> None:
    """Writes one text line per row, replacing only the partitions present in ``df``."""
    _writer(df.select(line_col, *partition_by), partition_by, files).text(path)


def message_id(value: Column) -> Column:
    """The id of a message: equal messages, such as those of a repeated attempt, have the same."""
    return F.sha2(value, 256)


def publish(df: DataFrame, sink: dict) -> None:
    """Sends rows with a ``value`` column to the request sink, each with its ``message_id``.

    ``sink`` is ``{"format": "kafka", "options": {...}}`` for a Kafka topic (the Kafka
    connector must be on the classpath) or ``{"format": "json", "path": ...}`` for files.  An
    attempt that stopped halfway may be repeated: consumers drop the repeats by the id, which
    Kafka messages have as a header, as ``read_published`` does for files.
    """
    fmt = sink.get("format", "json")
    df = df.withColumn("message_id", message_id(F.col("value")))
    if fmt == "kafka":
        header = F.struct(F.lit("message_id").alias("key"), F.col("message_id").cast("binary").alias("value"))
        out = df.select(F.col("query").alias("key"), "value", F.array(header).alias("headers"))
        out.write.format("kafka").options(**sink.get("options", {})).save()
    else:
        df.write.mode(sink.get("mode", "overwrite")).format(fmt).options(**sink.get("options", {})).save(sink["path"])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The messages that were published to files, each once however many attempts sent it."""
    return spark.read.json(path).dropDuplicates(["message_id"])
