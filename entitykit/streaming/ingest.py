"""Lawyer ingest as a Structured Streaming job over landed crawl files.

Entities are de-duplicated within their landing day.  The landing day is the event time:
days up to two days older than the newest one seen are taken in, which bounds the
de-duplication state, and an older day is left to a batch rerun of that day.  Checkpointed
progress and the file sink's commit log make a restart resume without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitykit import rules as R
from entitykit.operators import crawl as C
from entitykit.plans.crawl import LAWYER_COLUMNS, LAWYER_SCHEMA
from entitykit.session import fresh_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
from entitykit.sources.tables import read_table, stream_table

# a row at the watermark counts as late, so a day two days older than the newest needs three
LATE_DAYS = "3 days"


def stream_lawyers(stream: DataFrame, aliases: dict[str, str], late: str = LATE_DAYS) -> DataFrame:
    """Lawyer entities of a stream of crawl lines, distinct within each landing day."""
    people = C.lawyers(C.admit(stream), aliases).withColumn("landed", F.to_timestamp("ds", "yyyy-MM-dd"))
    # the state holds a digest for each entity instead of its seven columns
    digest = F.unhex(F.md5(F.to_json(F.struct(*LAWYER_COLUMNS))))
    return people.withColumn("digest", digest).withWatermark("landed", late).dropDuplicates(["digest", "landed"]).drop("digest")


def start_ingest_stream(
    spark: SparkSession,
    source_root: str,
    rules_root: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Starts the stream: crawl lines in, lawyer rows appended per landing day."""
    aliases = R.alias_map(read_table(spark, rules_root, "field_aliases"))
    stream = stream_table(spark, source_root, "crawl_lines", max_files=max_files)
    writer = (
        stream_lawyers(stream, aliases)
        .drop("landed")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
        .partitionBy("ds")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if rocksdb_state:
        # large de-duplication state lives off-heap in RocksDB rather than in executor memory
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return writer.start()


def stream_ingest_lawyers(spark: SparkSession, root: str) -> DataFrame:
    """Runs the ingest stream over everything landed so far and returns its output."""
    base = fresh_dir(spark, "stream-ingest")
    out, ckpt = f"{base}/out", f"{base}/checkpoint"
    query = start_ingest_stream(spark, root, root, out, ckpt)
    query.awaitTermination()
    return spark.read.schema(LAWYER_SCHEMA).parquet(out).select(*LAWYER_COLUMNS)
