"""Store and crawl cleaning on made-up documents: each rule where it applies."""

import json

from pyspark.sql import functions as F

from conftest import doc
from entitykit.operators.cleaning import CleaningRules, clean_entity, clean_flat
from entitykit.functions import json as J

RULES = CleaningRules(date_props=["P00000006"], money_props=["P00000005"])


def clean(spark, d):
    df = spark.createDataFrame([(doc(d),)], "doc string")
    return json.loads(df.select(clean_entity(J.parse("doc"), RULES)).first()[0])


def test_entity_rules(spark):
    d = {
        "@kg_id": "e1", "@type": "organization", "@creatTime": "",
        "P00000001": {"@value": "國際 (北京) 貿易有限公司**"},
        "P00000003": {"@value": "个人独资企业(4540)"},
        "P00000005": {"@value": 500},
        "P00000006": {"@value": "2010年3月1日"},
        "P00000011": {"@value": "在营(开业)"},
        "P00000002": {"@value": "91420106ma49fxb046"},
        "P00000016": {"@value": "企字123号"},
        "P00000013": {"@value": "<p>零售</p>"},
        "P00000012": {"@value": '<img src="x.png">'},
        "P00000004": {"@value": None},
        "P00000018": {"@value": [{"P00000019": "青松 (北京) 有限公司", "P00000022": "居民身份证", "P00000023": "香港"}]},
    }
    out = clean(spark, d)
    assert out["@creatTime"] == "NONE"
    assert out["P00000001"]["@value"] == "国际（北京）贸易有限公司"
    assert out["P00000003"]["@value"] == "个人独资企业"
    assert out["P00000005"]["@value"] == "5000000.0元"
    assert out["P00000006"]["@value"] == "2010-3-1"
    assert out["P00000011"]["@value"] == "存续"
    assert out["P00000002"]["@value"] == "91420106MA49FXB046"
    assert out["P00000016"]["@value"] == "NONE"
    assert out["P00000013"]["@value"] == "零售"
    assert "P00000012" not in out and "P00000004" not in out
    member = out["P00000018"]["@value"][0]
    assert member == {"P00000019": "青松（北京）有限公司", "P00000022": "中华人民共和国居民身份证", "P00000023": "中国(香港)"}


def test_entity_history_repair(spark):
    a = {"P00000019": "甲", "@startTime": "2019-01-01", "@endTime": "2019-06-01", "@updateTime": "u"}
    b = {"P00000019": "甲", "@startTime": "2019-06-10", "@endTime": "2019-12-01", "@updateTime": "u"}
    d = {
        "P00000015": {"@value": [], "@history": [a, b]},
        "P00000001": {"@value": "old", "@history": [
            {"@value": "甲公司", "@startTime": "2000-01-01", "@endTime": "unknown", "@updateTime": "u1"},
            {"@value": "甲公司", "@startTime": "2000-01-01", "@endTime": "unknown", "@updateTime": "u1"}]},
        "P00000095": {"@value": [], "@history": []},
        "P00000031": {"@value": []},
    }
    out = clean(spark, d)
    hist = out["P00000015"]["@history"]
    assert len(hist) == 1 and hist[0]["@startTime"] == "2019-01-01" and hist[0]["@endTime"] == "unknown"
    assert out["P00000015"]["@value"] == [{"@updateTime": "u", "P00000019": "甲"}]
    assert len(out["P00000001"]["@history"]) == 1 and out["P00000001"]["@value"] == "甲公司"
    assert out["P00000095"] == {"@history": [], "@value": []}
    assert out["P00000031"] == {"@value": []}


def test_flat_record_rules(spark):
    fields = spark.createDataFrame(
        [(doc({"P00000001": "青松 (北京) 律师事务所", "P00000006": "2010/03/01", "P00000011": "正常执业",
               "P00000063": [{"P00000019": " ", "P00000065": "L1", "P00000022": None, "P00000001": "甲 (乙) 所"},
                             {"P00000011": "吊销后注销", "P00000057": "罚款 （五万）\\r\\n"}], "P00000050": [],
               "P00000015": []}),)],
        "d string",
    ).select(F.map_entries(F.from_json("d", "map<string,variant>")).alias("e"))
    rows = F.transform(F.col("e"), lambda x: F.struct(x["key"].alias("prop"), x["value"].alias("value")))
    out = json.loads(fields.select(clean_flat(rows, RULES)).first()[0])
    assert out["P00000001"] == "青松（北京）律师事务所"
    assert "P00000006" not in out
    assert out["P00000011"] == "存续"
    assert out["P00000063"] == [{"P00000001": "甲（乙）所", "P00000019": "NONE", "P00000065": "L1"},
                                {"P00000011": "注销", "P00000057": "罚款(五万)"}]
    assert out["P00000050"] == []
    assert "P00000015" not in out


def test_aliases_and_bare_values(spark):
    out = clean(spark, {
        "P00000100": {"@value": ["甲 (北京)**", "NONE"]}, "P00000007": " ", "P00000006": "2010年3月1日",
        "P00000008": "<b>x</b>", "P00000050": "", "P00000009": 5,
    })
    assert out == {
        "P00000100": {"@value": ["甲（北京）", "NONE"]}, "P00000007": "NONE", "P00000006": "2010-3-1", "P00000050": "", "P00000009": 5,
    }
