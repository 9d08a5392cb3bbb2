"""Admission checks as a Structured Streaming job over landed refresh files.

Every landed row is checked on its own, without state across rows.  A row that lands twice
repeats its violations, which ``read_violations`` removes.  Progress lives in the
checkpoint; the file sink commits each micro-batch atomically through its metadata log, so a
restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from entitykit.operators.admission import AdmissionRules, violations
from entitykit.plans.admission import VIOLATION_KEY, VIOLATION_SCHEMA, admission_rules
from entitykit.session import fresh_dir
from entitykit.sources.tables import stream_table


def stream_violations(stream: DataFrame, rules: AdmissionRules) -> DataFrame:
    """The violation rows of a stream of landed rows."""
    return violations(stream, rules)


def read_violations(spark: SparkSession, path: str) -> DataFrame:
    """The distinct violations that the stream has written."""
    return spark.read.schema(VIOLATION_SCHEMA).parquet(path).select(*VIOLATION_KEY).distinct()


def start_validate_stream(
    spark: SparkSession,
    source_root: str,
    rules_root: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Starts the stream: landed refresh rows in, violation rows appended to Parquet."""
    rules = admission_rules(spark, rules_root)
    stream = stream_table(spark, source_root, "kg_refresh", max_files=max_files)
    writer = (
        stream_violations(stream, rules)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
        .partitionBy("ds")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_validate_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Runs the stream over everything landed so far and returns its output."""
    base = fresh_dir(spark, "stream-validate")
    out, ckpt = f"{base}/out", f"{base}/checkpoint"
    query = start_validate_stream(spark, root, root, out, ckpt)
    query.awaitTermination()
    return read_violations(spark, out)
