"""Crawl admission and lawyer ingest on made-up crawl lines."""

from pyspark.sql import functions as F

from conftest import doc
from entitykit.operators import crawl as C

ALIASES = {"legalName": "P00000001", "name": "P00000019", "zyzh": "P00000065", "foundingDate": "P00000006",
           "fullName": "P00000019", "licenseNo": "P00000065", "practiceFirm": "P00000001", "idType": "P00000022",
           "nation": "P00000023", "terms": "P00000063"}

FIRM = {"task_id": "t1",
        "crawler_task_info": {"kg_id": "f1", "crawler_time": "2020-06-01 10:00:00", "source": "registry",
                              "modelName": "12348:basic_lawyer_info"},
        "basic_lawyer_info": {"legalName": "青松律师事务所", "foundingDate": "2010年3月1日", "unmapped": "x",
                              "lawyerList": [{"name": "甲", "zyzh": "L001", "legalName": "青松(北京)律师事务所"},
                                             {"name": "乙"}, {"fullName": "丙", "licenseNo": " NONE "},
                                             {"fullName": "丁", "licenseNo": "Ｌ００２ ", "idType": "居民身份证"}]}}


def lines(spark, items):
    return spark.createDataFrame([("2020-06-02", x) for x in items], "ds string, line string")


def test_admission_reasons(spark):
    rows = [doc(FIRM) + "\t2\tnode-07", "{bad", "[1]", doc({"task_id": "t"}),
            doc({"crawler_task_info": {"modelName": "gsxt:major_person"}}),
            doc({"crawler_task_info": {"modelName": "hkgsxt:basic_enterprise_info"}}),
            doc({"task_id": "t", "crawler_task_info": "text"})]
    got = [(r.reject, r.entity_type) for r in C.admit(lines(spark, rows)).collect()]
    assert got == [(None, "lawfirm"), ("bad_json", None), ("bad_json", None), ("no_header", None),
                   ("no_task_id", None), (None, "registrationCompany"), ("no_header", None)]


def test_lawyers_from_a_firm(spark):
    people = {r.local_id: r for r in C.lawyers(C.admit(lines(spark, [doc(FIRM), doc(FIRM)])), ALIASES).distinct().collect()}
    assert set(people) == {"Lawyer:L001", "Lawyer:L002"}
    assert people["Lawyer:L001"].name == "甲" and people["Lawyer:L001"].firm == "青松（北京）律师事务所"
    assert people["Lawyer:L002"].id_type == "中华人民共和国居民身份证"


def test_field_precedence(spark):
    fields = spark.createDataFrame([(doc({"a": 1, "b": 2, "c": 3}),)], "m string").select(
        F.map_entries(F.from_json("m", "map<string,variant>")).alias("e"))
    aliases = {"a": "P1", "b": "P1", "c": "P2"}
    last = fields.select(F.inline(C.map_fields(F.col("e"), aliases, "last"))).collect()
    first = fields.select(F.inline(C.map_fields(F.col("e"), aliases, "first"))).collect()
    assert [(r.prop, r.field) for r in last] == [("P1", "b"), ("P2", "c")]
    assert [(r.prop, r.field) for r in first] == [("P1", "a"), ("P2", "c")]


def test_blank_rule(spark):
    vals = spark.createDataFrame([(x,) for x in ['""', '"  "', '"None"', '"NULL"', "null", "[]", '"x"', "[1]"]], "j string")
    out = {r.raw: (r.result, r.removed) for r in vals.select(F.parse_json("j").alias("v")).select(
        *[c.alias(n) for n, c in C.blank_rule(F.col("v")).items()]).collect()}
    assert out['""'] == ('"NONE"', False) and out['"  "'] == ('"NONE"', False) and out['"None"'] == ('"NONE"', False)
    assert out['"NULL"'] == ('"NULL"', False)
    assert out["null"] == (None, True) and out["[]"] == (None, True)
    assert out["[1]"] == ("[1]", False)


def test_ingest_job_replaces_only_its_day(spark, odd, tmp_path):
    from entitykit.plans.crawl import run_ingest_lawyers

    out = str(tmp_path / "people")
    days = [r.ds for r in spark.read.parquet(f"{odd}/crawl_lines.parquet").select("ds").distinct().limit(2).collect()]
    for d in days:
        run_ingest_lawyers(spark, odd, odd, out, d)
    first = run_ingest_lawyers(spark, odd, odd, out, days[0]).count()
    written = spark.read.schema("value string, ds string").text(out)
    assert written.where(F.col("ds") == days[0]).count() == first
    assert {r.ds for r in written.select("ds").distinct().collect()} == set(days)


def test_approximate_lawyer_counts_stay_within_bound(spark, odd):
    from entitykit.plans.crawl import approx_distinct_lawyers_per_day, ingest_lawyers

    exact = {r.ds: r.n for r in ingest_lawyers(spark, odd).groupBy("ds").agg(F.countDistinct("licence").alias("n")).collect()}
    approx = {r.ds: r.lawyers for r in approx_distinct_lawyers_per_day(spark, odd).collect()}
    errors = [abs(approx[d] - exact.get(d, 0)) / max(exact.get(d, 0), 1) for d in approx]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
