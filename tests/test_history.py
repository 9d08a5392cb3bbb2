"""History repair on made-up member histories: tenure merging, de-duplication, reopening."""

import datetime as dt
import json

from conftest import doc
from entitykit.operators import history as H


def store(spark, docs):
    return spark.createDataFrame([(f"k{i}", d) for i, d in enumerate(docs)], "key string, doc string")


def stint(start, end, name="甲"):
    return {"P00000019": name, "@startTime": start, "@endTime": end, "@updateTime": "2020-01-01"}


def merged(spark, a, b):
    d = doc({"@kg_id": "k", "P00000015": {"@value": [], "@history": [stint(*a), stint(*b)]}})
    rows = H.merge_tenures(store(spark, [d])).collect()
    return sorted(((r.start, r.end, r.stints) for r in rows), key=str)


def D(s):
    return dt.date.fromisoformat(s)


def test_merge_examples(spark):
    assert merged(spark, ("unknown", "2020-01-01"), ("2020-01-15", "unknown")) == [(None, None, 2)]
    assert len(merged(spark, ("unknown", "2020-01-01"), ("2020-01-16", "unknown"))) == 2
    assert merged(spark, ("2019-01-01", "2019-06-01"), ("2019-06-10", "2019-12-01")) == [(D("2019-01-01"), D("2019-12-01"), 2)]
    assert len(merged(spark, ("2010-01-01", "2011-01-01"), ("2019-01-01", "2019-12-01"))) == 2
    assert merged(spark, ("2018-01-01", "unknown"), ("2019-01-01", "unknown")) == [(D("2018-01-01"), None, 2)]


def test_merge_is_transitive_and_pools_documents(spark):
    a = doc({"P00000015": {"@history": [stint("2019-01-01", "2019-02-01"), stint("2019-03-01", "2019-04-01")]}})
    b = doc({"P00000015": {"@history": [stint("2019-02-10", "2019-02-25")]}})
    df = spark.createDataFrame([("k", a), ("k", b), ("k", b)], "key string, doc string")
    rows = H.merge_tenures(df).collect()
    assert [(r.start, r.end, r.stints) for r in rows] == [(D("2019-01-01"), D("2019-04-01"), 3)]


def test_dedupe_keeps_last(spark):
    a, b = {"x": 1, "y": 2}, {"x": 2}
    d = doc({"P1": {"@history": [a, b, {"y": 2, "x": 1}]}, "P2": {"@history": []}, "P3": {"@history": "no"}})
    rows = {r.prop: (r.kept, r.removed) for r in H.dedupe_history(store(spark, [d, d])).collect()}
    assert rows == {"P1": ([1, 2], 1), "P2": ([], 0)}


def test_reopen_and_rebuild(spark):
    d = doc({"P00000015": {"@value": [], "@history": [stint("2010-01-01", "2011-01-01"), stint("2012-01-01", "unknown")]},
             "P00000001": {"@value": "old", "@history": [
                 {"@value": "a", "@endTime": "unknown", "@updateTime": "u1"},
                 {"@value": "b", "@endTime": "unknown", "@updateTime": "u2"}]}})
    rows = H.reopen_history(store(spark, [d])).collect()
    assert [(r.prop, r.reopened, r.entries) for r in rows] == [("P00000015", 1, 2)]
    cur = {r.prop: r for r in H.rebuild_current(store(spark, [d])).collect()}
    assert (cur["P00000001"].value, cur["P00000001"].update_time) == ("b", "u2")
    assert cur["P00000015"].members == ['{"@updateTime":"2020-01-01","P00000019":"甲"}']


def test_stints_merge_inside_a_document(spark):
    from pyspark.sql import functions as F

    from entitykit.functions import json as J

    hist = [stint("2019-01-01", "2019-06-01"), stint("2019-06-10", "2019-12-01"), stint("2010-01-01", "2011-01-01", "乙"),
            stint("2019-11-01", "unknown"), 5]
    df = spark.createDataFrame([(doc(hist),)], "h string").select(J.as_list(F.parse_json("h")).alias("h"))
    out = [json.loads(x) for x in df.select(F.transform(H.merge_stints(F.col("h")), lambda e: F.to_json(e))).first()[0]]
    assert out[0]["@startTime"] == "2019-01-01" and out[0]["@endTime"] == "unknown"
    assert out[1]["P00000019"] == "乙" and out[1]["@endTime"] == "2011-01-01"
    assert out[2] == 5 and len(out) == 3
