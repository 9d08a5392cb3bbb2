"""The streams equal their batch forms, also when stopped and restarted in between."""

import os

from pyspark.sql import functions as F

from entitykit.plans.admission import VIOLATION_KEY, admission_rules
from entitykit.operators.admission import violations
from entitykit.plans.crawl import LAWYER_COLUMNS, ingest_lawyers
from entitykit.plans.codes import daily_code_requests
from entitykit.streaming.ingest import start_ingest_stream
from entitykit.streaming.requests import start_request_stream
from entitykit.streaming.validate import read_violations, start_validate_stream


def split_copy(spark, src_root, name, dest_root, parts):
    """Writes ``name`` as ``parts`` files (a repeated slice included), to land in batches."""
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dest_root, f"{name}.parquet")
    df.repartition(parts).write.parquet(folder)
    df.limit(20).write.mode("append").parquet(folder)
    return dest_root


def test_validate_stream_restart_equals_batch(spark, odd, tmp_path):
    root = split_copy(spark, odd, "kg_refresh", str(tmp_path / "in"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        start_validate_stream(spark, root, odd, out, ckpt, max_files=1).awaitTermination()
    got = read_violations(spark, out)
    batch = violations(spark.read.parquet(os.path.join(odd, "kg_refresh.parquet")), admission_rules(spark, odd)).distinct()
    assert got.count() == batch.count()
    assert got.select(*VIOLATION_KEY).exceptAll(batch.select(*VIOLATION_KEY)).count() == 0


def test_ingest_stream_equals_batch(spark, odd, tmp_path):
    root = split_copy(spark, odd, "crawl_lines", str(tmp_path / "in"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_ingest_stream(spark, root, odd, out, ckpt, max_files=2).awaitTermination()
    start_ingest_stream(spark, root, odd, out, ckpt, max_files=2).awaitTermination()
    got = spark.read.schema("local_id string, licence string, name string, firm string, id_type string, ds string").parquet(out)
    batch = ingest_lawyers(spark, odd)
    assert got.select(*LAWYER_COLUMNS).exceptAll(batch).count() == 0
    assert batch.exceptAll(got.select(*LAWYER_COLUMNS)).count() == 0
    assert got.groupBy(*LAWYER_COLUMNS).count().where(F.col("count") > 1).count() == 0


def test_a_day_two_days_older_is_taken_in(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "crawl_lines.parquet")).where("line like '%lawyerList%'").select("line").limit(40).collect()
    root, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for day in ("2024-03-03", "2024-03-03", "2024-03-01"):
        rows = spark.createDataFrame([(day, r.line) for r in lines], "ds string, line string")
        rows.write.mode("append").parquet(f"{root}/crawl_lines.parquet")
        start_ingest_stream(spark, root, odd, out, ckpt).awaitTermination()
    days = {str(r.ds) for r in spark.read.parquet(out).select("ds").distinct().collect()}
    assert days == {"2024-03-01", "2024-03-03"}


def test_request_stream_sends_each_code_once(spark, odd, tmp_path):
    root = split_copy(spark, odd, "code_seeds", str(tmp_path / "in"), 3)
    sink, ckpt = {"path": str(tmp_path / "out")}, str(tmp_path / "ckpt")
    start_request_stream(spark, root, "2024-04-01", "u", sink, ckpt, max_files=2).awaitTermination()
    spark.read.parquet(os.path.join(odd, "code_seeds.parquet")).write.mode("append").parquet(f"{root}/code_seeds.parquet")
    start_request_stream(spark, root, "2024-04-01", "u", sink, ckpt, max_files=2).awaitTermination()
    got = [r.query for r in spark.read.json(sink["path"]).collect()]
    want = [r.query for r in daily_code_requests(spark, odd, "2024-04-01").collect()]
    assert sorted(got) == sorted(want)
