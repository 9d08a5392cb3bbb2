"""New store versions and the tables derived from them, against plain-Python versions."""

import json
import re
from collections import defaultdict
from datetime import datetime

import pytest

from entitykit.plans import crawl, entities, linking
from entitykit.plans.admission import admission_rules
from entitykit.operators.admission import violations
from entitykit.sources.tables import read_keyed_lines, read_table


def objects(rows):
    """The documents that are JSON objects, with their keys."""
    for r in rows:
        try:
            d = json.loads(r.doc)
        except ValueError:
            continue
        if isinstance(d, dict):
            yield r.key, d


@pytest.fixture(scope="module")
def cleaned(spark, odd):
    return entities.clean_entity_store(spark, odd).collect()


def test_vocabulary_in_use(spark, odd, cleaned):
    held = defaultdict(set)
    for key, d in objects(cleaned):
        for prop, p in d.items():
            if not isinstance(p, dict):
                continue
            value, past = p.get("@value"), p.get("@history")
            past = past if isinstance(past, list) else []
            if prop in ("P00000003", "P00000011"):
                for s in [value, *(e.get("@value") for e in past if isinstance(e, dict))]:
                    if isinstance(s, str):
                        held[prop, s].add(key)
            for e in [*(value if isinstance(value, list) else []), *past]:
                for code in ("P00000022", "P00000023"):
                    if isinstance(e, dict) and isinstance(e.get(code), str):
                        held[code, e[code]].add(key)
    vocab = {(r.prop, r.value) for r in read_table(spark, odd, "prop_vocab").collect()}
    want = {(*k, len(held.get(k, ())), k in vocab) for k in held.keys() | vocab}
    got = [tuple(r) for r in entities.collect_vocabulary(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_member_periods(spark, odd):
    crawls = defaultdict(lambda: defaultdict(set))
    for r in crawl.clean_crawl_records(spark, odd).collect():
        d = json.loads(r.doc)
        if not d.get("@kg_id") or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", d.get("@crawler_time") or ""):
            continue
        for prop, field in (("P00000063", "P00000065"), ("P00000015", "P00000019")):
            if isinstance(d.get(prop), list):
                found = {m.get(field) for m in d[prop]} - {None, "NONE"}
                crawls[d["@kg_id"], prop][datetime.fromisoformat(d["@crawler_time"])] |= found
    want = set()
    for (kg_id, prop), by_time in crawls.items():
        times = sorted(by_time)
        for member in set().union(*by_time.values()):
            start = None
            for i, t in enumerate([*times, None]):
                there = t is not None and member in by_time[t]
                if there and start is None:
                    start = i
                elif not there and start is not None:
                    want.add((kg_id, prop, member, times[start], t, i - start))
                    start = None
    got = [tuple(r) for r in crawl.crawled_member_periods(spark, odd).select("kg_id", "prop", "member", "start", "end", "crawls").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[4] for r in got) and any(r[5] > 1 for r in got)


def test_refreshed_documents(spark, odd, tmp_path):
    store = read_table(spark, odd, "kg_store")
    out, held = str(tmp_path / "store"), str(tmp_path / "held")
    got = entities.run_load_refreshed(spark, store, odd, out, held).collect()
    refresh = read_table(spark, odd, "kg_refresh")
    clean = entities.clean_store(refresh, entities.cleaning_rules(spark, odd))
    # the two passes keep the rows in order
    rows = [(r.ds, r.hour, r.key, c.doc) for r, c in zip(refresh.collect(), clean.collect(), strict=True)]
    checked = spark.createDataFrame(rows, "ds string, hour string, key string, doc string")
    bad = {tuple(r) for r in violations(checked, admission_rules(spark, odd), id_cols=["ds", "hour", "key", "doc"]).select("ds", "hour", "key", "doc").collect()}
    best = {}
    for ds, hour, key, text in set(rows) - bad:
        best[key] = max(best.get(key, ("", "", "")), (ds, hour, text))
    want = [(k, t, ds, hour) for k, (ds, hour, t) in best.items()]
    want += [(r.key, r.doc, None, None) for r in store.collect() if r.key not in best]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {(r.ds, r.hour, r.key, r.doc) for r in spark.read.parquet(held).collect()} == bad
    assert min(len(r.codes) for r in spark.read.parquet(held).collect()) > 0
    again = entities.run_load_refreshed(spark, read_keyed_lines(spark, out), odd, out + "2", held + "2").collect()
    assert sorted((r.key, r.doc) for r in again) == sorted((r.key, r.doc) for r in got)


def test_linking_the_written_store_again_adds_nothing(spark, odd, tmp_path):
    entities.run_clean_store(spark, odd, str(tmp_path / "clean"))
    store = read_keyed_lines(spark, str(tmp_path / "clean"))
    added = linking.run_link_store(spark, store, odd, "2024-04-01", str(tmp_path / "next")).collect()
    assert {r.prop for r in added} == {"P00000014", "P00000093", "P00000094"}
    assert len({(r.prop, r.ext_id, r.kg_id) for r in added}) == len(added)
    following = read_keyed_lines(spark, str(tmp_path / "next"))
    stored = {(p, i["id"], d.get("@kg_id")) for _, d in objects(following.collect()) for p in ("P00000014", "P00000093", "P00000094")
              if isinstance(d.get(p), dict) for i in d[p].get("@value") or []}
    assert {(r.prop, r.ext_id, r.kg_id) for r in added} <= stored
    assert linking.run_link_store(spark, following, odd, "2024-04-02", str(tmp_path / "last")).count() == 0
