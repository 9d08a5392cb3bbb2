"""ID mapping: the candidate order is total, reconciliation follows its table, and a rerun
after applying the changes changes nothing.  Entities are made up for the test."""

import itertools

from pyspark.sql import functions as F

from conftest import doc
from entitykit.operators import linking as L
from entitykit.operators.documents import entity_docs


def entity(kg_id, status, name, current, founded, code="91420106MA49FXB046", links=None):
    d = {"@kg_id": kg_id, "@type": "organization",
         "P00000001": {"@value": name, "@history": [
             {"@value": name, "@startTime": "2000-01-01", "@endTime": "unknown" if current else "2019-01-01"}]},
         "P00000011": {"@value": status}, "P00000006": {"@value": founded}, "P00000002": {"@value": code}}
    if links is not None:
        d["P00000093"] = {"@value": [{"id": i, "name": n} for i, n in links], "@updateTime": "2024-01-01"}
    return doc(d)


def test_cycle_resolves_to_one_winner_in_every_order(spark):
    ents = [entity("a", "存续", "青松", False, "2000-01-01"), entity("b", "注销", "青松", True, "2020-01-01"),
            entity("c", "其他", "青松", True, "2010-01-01")]
    src = spark.createDataFrame([("7", "青松")], "ext_id string, name string")
    for order in itertools.permutations(ents):
        store = spark.createDataFrame([(f"r{i}", d) for i, d in enumerate(order)], "key string, doc string")
        best = L.best_match(src, L.name_index(entity_docs(store))).collect()
        assert [(r.ext_id, r.kg_id) for r in best] == [("7", "a")]


def test_blank_names_never_match(spark):
    store = spark.createDataFrame([("r", entity("a", "存续", "NONE", True, "2000-01-01"))], "key string, doc string")
    src = spark.createDataFrame([("7", "NONE")], "ext_id string, name string")
    assert L.best_match(src, L.name_index(entity_docs(store))).count() == 0


def reconcile_case(spark, stored, fresh):
    store = spark.createDataFrame([("r", entity("e", "存续", "x", True, "2000-01-01", links=stored))], "key string, doc string")
    ents = entity_docs(store)
    src = spark.createDataFrame(fresh, "ext_id string, name string")
    fresh_sets = L.link_sets(L.refresh_links(L.stored_links(ents, L.PARTNER_PROP), src))
    row = L.reconcile(L.stored_link_sets(ents, L.PARTNER_PROP), fresh_sets, "2024-04-01").first()
    return [(x.id, x.name) for x in row.links], row.changed


def test_reconcile_table(spark):
    assert reconcile_case(spark, [("1", "A")], [("1", "A")]) == ([("1", "A")], False)
    assert reconcile_case(spark, [("1", "A")], [("1", "B")]) == ([("1", "B")], True)
    assert reconcile_case(spark, [("1", "A"), ("2", "C")], [("1", "A")]) == ([("1", "A"), ("2", "C")], False)
    assert reconcile_case(spark, [("1", "A"), ("2", "C")], [("1", "B")]) == ([("1", "B")], True)
    assert reconcile_case(spark, [("1", "A")], [("9", "Z")]) == ([("1", "A")], False)


def test_rerun_after_applying_changes_changes_nothing(spark, sf001, tmp_path):
    from entitykit.plans.linking import next_store_version, partner_source
    from entitykit.sources.tables import read_table

    store = read_table(spark, sf001, "kg_store")
    src = partner_source(spark, sf001)
    first = L.map_ids(entity_docs(store), src, L.PARTNER_PROP, "2024-04-01")
    assert first.where(F.col("kind") == "changed").count() > 0
    next_store_version(spark, store, src, "partner", "2024-04-01").write.parquet(str(tmp_path / "next"))
    nxt = spark.read.parquet(str(tmp_path / "next"))
    again = L.map_ids(entity_docs(nxt), src, L.PARTNER_PROP, "2024-04-01")
    kinds = {r.kind: r.n for r in again.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds.get("added", 0) == 0 and kinds.get("changed", 0) == 0
    assert nxt.count() == store.count()
