"""Reruns replace their output, changed rules take effect, and large vocabularies work."""

import json

from pyspark.sql import functions as F

from entitykit.operators import history
from entitykit.operators.admission import AdmissionRules, violations
from entitykit.functions import json as J
from entitykit.plans.admission import run_validate_hour

HOUR = dict(ds="2024-03-01", hour="00")


def write_rules(spark, root, values):
    spark.createDataFrame([(1, "status", "P00000011")], "line_no int, alias string, prop string").write.mode("overwrite").parquet(f"{root}/field_aliases.parquet")
    spark.createDataFrame([("P00000011", v) for v in values], "prop string, value string").write.mode("overwrite").parquet(f"{root}/prop_vocab.parquet")


def test_clean_rerun_empties_the_report(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    doc = {"@kg_id": "k", "@type": ["Org"], "@creatTime": "2024-03-01", "@updateTime": "2024-03-01", "P00000011": {"@value": "open", "@history": []}}
    row = [("2024-03-01", "00", "k", json.dumps(doc))]
    spark.createDataFrame(row, "ds string, hour string, key string, doc string").write.parquet(f"{root}/kg_refresh.parquet")
    write_rules(spark, root, ["closed"])
    before = run_validate_hour(spark, root, out_root=out, **HOUR).collect()
    assert [v for r in before for v in r.oov]
    write_rules(spark, root, ["closed", "open"])
    after = run_validate_hour(spark, root, out_root=out, **HOUR).collect()
    assert not [v for r in after for v in r.oov or []]


def test_vocabulary_of_many_values(spark):
    rules = AdmissionRules(checked_props=["P00000011"], vocab={"P00000011": [f"v{i}" for i in range(120_000)]})
    docs = [("d", "h", str(i), json.dumps({"P00000011": {"@value": v}})) for i, v in enumerate(("v119999", "absent"))]
    found = violations(spark.createDataFrame(docs, "ds string, hour string, key string, doc string"), rules, checks=["vocabulary"])
    assert [r.key for r in found.collect()] == ["1"]


def test_only_merged_stints_get_new_bounds(spark):
    entries = [
        {"@value": "a", "@startTime": "2019-6-1", "@endTime": "2020年1月1日"},
        {"@value": "b", "@startTime": "2010-01-01", "@endTime": "2011-02-01"},
        {"@value": "b", "@startTime": "2011-02-03", "@endTime": "2012-01-01"},
    ]
    table = spark.createDataFrame([(json.dumps(entries),)], "doc string")
    merged = table.select(F.to_json(F.transform(history.merge_stints(J.as_list(J.parse("doc"))), lambda e: J.as_object(e))).alias("m")).first().m
    assert json.loads(merged) == [entries[0], {"@value": "b", "@startTime": "2010-01-01", "@endTime": entries[2]["@endTime"]}]
