"""Lookup requests as a Structured Streaming job over arriving seeds.

Due seeds are expanded as they arrive.  The codes already published are the stream's state,
so each is sent once however many seeds or batches produce it.  Start a new checkpoint for
each day, which also bounds that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitykit.operators import seeds as S
from entitykit.plans.codes import DEFAULT_AS_OF, DEFAULT_USER
from entitykit.session import fresh_dir
from entitykit.sources.tables import stream_table

REQUEST_SCHEMA = "query string, site string, time string, user string, taskname string, value string"


def stream_requests(seeds: DataFrame, as_of: str, user: str) -> DataFrame:
    """One request per distinct code of the stream's due seeds, stamped by micro-batch."""
    return S.request_messages(S.expand_candidates(S.due_rows(seeds, as_of)), F.current_timestamp(), user)


def start_request_stream(
    spark: SparkSession,
    source_root: str,
    as_of: str,
    user: str,
    sink: dict,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Starts the stream: seeds in, request messages to the sink (see ``sinks.publish``).

    The file sink commits each micro-batch atomically, so a restart neither loses nor
    repeats a code.  Kafka may repeat the batch during which the job stopped.
    """
    messages = stream_requests(stream_table(spark, source_root, "code_seeds", max_files=max_files), as_of, user)
    options = dict(sink.get("options", {}))
    if sink.get("format") == "kafka":
        messages = messages.select(F.col("query").alias("key"), "value")
    else:
        options["path"] = sink["path"]
    writer = messages.writeStream.format(sink.get("format", "json")).options(**options)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_code_requests(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, user: str = DEFAULT_USER) -> DataFrame:
    """Runs the stream over all seeds present and returns the messages that it published."""
    base = fresh_dir(spark, "stream-requests")
    query = start_request_stream(spark, root, as_of, user, {"path": f"{base}/out"}, f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(REQUEST_SCHEMA).json(f"{base}/out")
