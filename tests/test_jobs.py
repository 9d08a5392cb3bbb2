"""Scheduled jobs end to end: line files round-trip, reruns replace only their partition."""

import json

from pyspark.sql import functions as F

from entitykit.operators import documents as D
from entitykit.plans import admission, codes, linking
from entitykit.sources.sinks import publish, read_published, write_keyed_lines
from entitykit.sources.tables import read_keyed_lines, read_table


def test_keyed_lines_round_trip(spark, odd, tmp_path):
    store = read_table(spark, odd, "kg_store")
    write_keyed_lines(D.keyed_lines(store), str(tmp_path / "lines"))
    back = {(r.key, json.dumps(json.loads(r.doc), sort_keys=True)) for r in read_keyed_lines(spark, str(tmp_path / "lines")).collect()}
    expected = set()
    for r in store.collect():
        try:
            expected.add((r.key, json.dumps(json.loads(r.doc), sort_keys=True)))
        except ValueError:
            pass
    assert back == expected


def test_validate_job_replaces_only_its_hour(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    hours = [(r.ds, r.hour) for r in read_table(spark, sf001, "kg_refresh").select("ds", "hour").distinct().limit(2).collect()]
    for ds, hour in hours:
        admission.run_validate_hour(spark, sf001, ds, hour, out)
    again = admission.run_validate_hour(spark, sf001, *hours[0], out).count()
    written = spark.read.schema(admission.REPORT_SCHEMA).parquet(out)
    assert written.where((F.col("ds") == hours[0][0]) & (F.col("hour") == hours[0][1])).count() == again
    assert written.select("ds", "hour").distinct().count() == len(set(hours))


def test_map_ids_job_writes_three_outputs(spark, sf001, tmp_path):
    store = read_table(spark, sf001, "kg_store")
    result = linking.run_map_ids(spark, store, linking.partner_source(spark, sf001), "partner", str(tmp_path / "m"), "2024-04-01")
    changed = spark.read.text(str(tmp_path / "m" / "changed")).collect()
    assert len(changed) == result.where(F.col("kind") == "changed").count()
    key, doc = changed[0].value.split("\t", 1)
    env = json.loads(doc)["P00000093"]
    assert env["@kg_id"] == key and env["@source"] == "cmpt-IDMapping" and env["@type"] == "organization"
    assert env["@updateTime"] == "2024-04-01"
    for kind in ("stock", "added"):
        assert spark.read.text(str(tmp_path / "m" / kind)).count() == result.where(F.col("kind") == kind).count()


def test_daily_requests_job_publishes_once_with_one_timestamp(spark, sf001, tmp_path):
    sink = {"format": "json", "path": str(tmp_path / "requests")}
    out = codes.run_daily_code_requests(spark, sf001, "2024-04-01", "u", sink)
    sent = spark.read.json(str(tmp_path / "requests"))
    assert sent.count() == out.count() == out.select("query").distinct().count()
    assert sent.select("time").distinct().count() == 1


def test_cleaning_jobs_write_lines(spark, odd, tmp_path):
    from entitykit.plans.crawl import run_clean_crawl
    from entitykit.plans.entities import run_clean_store

    run_clean_store(spark, odd, str(tmp_path / "store"))
    lines = spark.read.text(str(tmp_path / "store"))
    assert lines.count() == read_table(spark, odd, "kg_store").count()
    day = read_table(spark, odd, "crawl_lines").select("ds").first().ds
    run_clean_crawl(spark, odd, str(tmp_path / "crawl"), day)
    written = spark.read.schema("value string, ds string").text(str(tmp_path / "crawl"))
    assert written.select("ds").distinct().collect()[0].ds == day
    key, doc = written.first().value.split("\t", 1)
    assert isinstance(json.loads(doc), dict)


def test_publishing_again_after_a_stop_repeats_no_message(spark, sf001, tmp_path):
    messages = codes.daily_code_requests(spark, sf001).limit(500)
    messages.write.parquet(str(tmp_path / "messages"))
    messages = spark.read.parquet(str(tmp_path / "messages"))
    sink = {"format": "json", "path": str(tmp_path / "requests"), "mode": "append"}
    publish(messages.orderBy("query").limit(200), sink)  # an attempt that stopped halfway
    publish(messages, sink)
    assert spark.read.json(sink["path"]).count() == 700
    sent = read_published(spark, sink["path"])
    assert sorted(r["value"] for r in sent.collect()) == sorted(r["value"] for r in messages.collect())
