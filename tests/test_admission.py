"""Admission checks: every code fires on the change that should trigger it, and bad
documents never stop the job.  The documents are made up for the test."""

import copy

import pytest

from conftest import doc
from entitykit.operators.admission import AdmissionRules, violation_report, violations

VALID = {
    "@kg_id": "e1", "@type": "organization", "@creatTime": "2020-01-01",
    "P00000001": {"@value": "青松（北京）有限公司", "@history": [
        {"@value": "青松商行", "@startTime": "2010-03-01", "@endTime": "2015-06-30", "@updateTime": "2020-01-01"},
        {"@value": "青松（北京）有限公司", "@startTime": "2015-07-01", "@endTime": "unknown", "@updateTime": "2020-01-01"}]},
    "P00000004": {"@value": "甲"},
    "P00000006": {"@value": "2010-3-1", "@history": [
        {"@value": "2010-3-1", "@startTime": "unknown", "@endTime": "unknown", "@updateTime": "2020-01-01"}]},
    "P00000012": {"@value": "北京", "@structValue": {"city": "北京"}},
    "P00000015": {"@value": [{"P00000019": "甲", "P00000023": "中国"}], "@history": [
        {"P00000019": "甲", "P00000023": "中国", "@startTime": "2010-03-01", "@endTime": "unknown"}]},
    "P00000100": {"@value": ["青松贸易"]},
}
RULES = AdmissionRules(
    checked_props=["P00000001", "P00000004", "P00000006", "P00000012", "P00000015"],
    vocab={"P00000023": ["中国"], "P00000011": ["存续"], "P00000003": ["其他"]},
)


def changed(fn):
    d = copy.deepcopy(VALID)
    fn(d)
    return doc(d)


CASES = [
    ("002", lambda: "[]"),
    ("002", lambda: '{"@kg_id": "e1"'),
    ("002", lambda: doc(VALID) + " x"),
    ("002", lambda: doc(VALID) + "}"),
    ("003", lambda: changed(lambda d: d.pop("@creatTime"))),
    ("011", lambda: changed(lambda d: d.update({"@type": None}))),
    ("004", lambda: changed(lambda d: d.update({"P00000004": "x"}))),
    ("006", lambda: changed(lambda d: d.update({"P00000004": {}}))),
    ("009", lambda: changed(lambda d: d.update({"P00000004": {"@value": None}}))),
    ("007", lambda: changed(lambda d: d["P00000001"].update({"@history": {}}))),
    ("008", lambda: changed(lambda d: d["P00000001"].update({"@history": [1]}))),
    ("010", lambda: changed(lambda d: d["P00000001"]["@history"][0].update({"@endTime": None}))),
    ("005", lambda: changed(lambda d: d.update({"P00000012": {"@value": "x", "@structValue": None}}))),
    ("P00000023", lambda: changed(lambda d: d["P00000015"]["@history"][0].update({"P00000023": "Atlantis"}))),
    ("P00000006", lambda: changed(lambda d: d["P00000006"].update({"@value": "2010/03/01"}))),
    ("P00000099", lambda: changed(lambda d: d["P00000015"]["@history"].append(
        {"P00000019": "甲", "P00000023": "中国", "@startTime": "2012-01-01", "@endTime": "2013-01-01"}))),
    ("P00000098", lambda: changed(lambda d: d["P00000001"]["@history"].append(dict(d["P00000001"]["@history"][0])))),
]


def run(spark, docs):
    df = spark.createDataFrame([("2024-01-01", "00", f"k{i}", d) for i, d in enumerate(docs)],
                               "ds string, hour string, key string, doc string")
    return violations(df, RULES, keep_check=True)


def test_valid_document_is_clean(spark):
    assert run(spark, [doc(VALID)]).count() == 0


@pytest.mark.parametrize("code,make", CASES)
def test_each_code_fires(spark, code, make):
    codes = {r.code for r in run(spark, [make()]).collect()}
    assert code in codes


def test_paths_and_values(spark):
    rows = run(spark, [changed(lambda d: d["P00000001"]["@history"][0].update({"@endTime": None})),
                       changed(lambda d: d.update({"P00000004": "x"}))]).collect()
    by_code = {r.code: r for r in rows}
    assert by_code["010"].path == "P00000001/@history/0/@endTime" and by_code["010"].value == "null"
    assert by_code["004"].path == "P00000004" and by_code["004"].value == '"x"'


def test_report_merges_documents_of_a_key(spark):
    docs = [changed(lambda d: d["P00000015"]["@history"][0].update({"P00000023": "Atlantis"})),
            changed(lambda d: d.pop("@creatTime")), "not json", doc(VALID)]
    df = spark.createDataFrame([("2024-01-01", "00", "k", d) for d in docs], "ds string, hour string, key string, doc string")
    report = violation_report(violations(df, RULES, keep_check=True)).collect()
    assert len(report) == 1
    assert report[0].codes == ["002", "003", "P00000023"]
    assert report[0].oov == ["Atlantis"]


def test_whole_table_runs_with_odd_rows(spark, odd):
    from entitykit.plans.admission import validate_refresh_hour

    report = validate_refresh_hour(spark, odd)
    assert report.count() > 0
