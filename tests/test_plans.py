"""Plans stay on the JVM: no Python evaluation node, filters reach the scan."""

import pytest

from entitykit.operators.admission import AdmissionRules, violations
from entitykit.plans import admission, cleaning, crawl, linking, shops


@pytest.mark.parametrize("query", [admission.validate_refresh_hour, cleaning.normalize_money, crawl.ingest_lawyers,
                                   linking.map_partner_ids, shops.build_shop_entities])
def test_no_python_evaluation(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_hour_filter_is_pushed_to_the_scan(spark, sf001):
    plan = admission.refresh_hour_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(hour,00)" in plan


def test_partner_scan_pushes_its_filter(spark, sf001):
    plan = linking.partner_source_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(certification,1)" in plan


def test_checks_are_compiled(spark):
    """Spark interprets the whole expression of a generator that holds a lambda."""
    docs = spark.createDataFrame([("a", '{"@type": "x", "P00000003": {"@value": "y", "@history": [1, {"@value": null}]}}')], "key string, doc string")
    found = violations(docs, AdmissionRules(checked_props=["P00000003"]), id_cols=["key"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert generators and not any("lambda" in line for line in generators)
    assert {(r.code, r.path) for r in found.collect()} == {
        ("003", "@kg_id"), ("003", "@creatTime"), ("P00000003", "P00000003/@value"),
        ("008", "P00000003/@history/0"), ("010", "P00000003/@history/1/@value"),
    }
