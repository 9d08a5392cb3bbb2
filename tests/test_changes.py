"""Change log, repair of failing documents, crawled firms and new seeds, against plain-Python versions."""

import json
from collections import Counter, defaultdict
from datetime import datetime

from entitykit.functions import codes as K
from entitykit.operators.admission import violations
from entitykit.operators.changes import change_log
from entitykit.plans import changes, cleaning, codes, crawl, entities
from entitykit.plans.admission import admission_rules
from entitykit.sources.tables import read_keyed_lines, read_table


def load(text):
    try:
        d = json.loads(text)
    except (TypeError, ValueError):
        return None
    return d if isinstance(d, dict) else None


def items(doc):
    found = set()
    for prop, p in (load(doc) or {}).items():
        if isinstance(p, dict) and "@value" in p:
            for x in p["@value"] if isinstance(p["@value"], list) else [p["@value"]]:
                if isinstance(x, dict):
                    x = {k: y for k, y in x.items() if k != "@updateTime"}
                found.add((prop, json.dumps(x, ensure_ascii=False, sort_keys=True)))
    return found


def test_change_log(spark, odd):
    refresh = read_table(spark, odd, "kg_refresh").collect()
    rules, admission = entities.cleaning_rules(spark, odd), admission_rules(spark, odd)

    def cleaned(texts):
        texts = sorted({t for t in texts if load(t) is not None})
        table = spark.createDataFrame([(t, t) for t in texts], "key string, doc string")
        return {r.key: r.doc for r in entities.clean_store(table, rules).collect()}

    new = cleaned(r.doc for r in refresh)
    found = violations(spark.createDataFrame(list(new.items()), "key string, doc string"), admission, id_cols=["key"])
    bad = {r.key for r in found.select("key").collect()}
    versions = defaultdict(dict)
    for r in refresh:
        if r.doc in new and r.doc not in bad:
            versions[r.key][r.ds, r.hour] = max(versions[r.key].get((r.ds, r.hour), ""), r.doc)
    stored = [r for r in read_table(spark, odd, "kg_store").collect() if load(r.doc) is not None and r.key in versions]
    for r in stored:
        versions[r.key]["", ""] = max(versions[r.key].get(("", ""), ""), r.doc)
    new |= cleaned(r.doc for r in stored)
    want = set()
    for key, held in versions.items():
        order = sorted(held)
        for a, b in zip(order, order[1:]):
            before, after = items(new[held[a]]), items(new[held[b]])
            want |= {(key, *b, prop, "added", x) for prop, x in after - before}
            want |= {(key, *b, prop, "removed", x) for prop, x in before - after}
    got = [(*r[:5], json.dumps(json.loads(r.item), ensure_ascii=False, sort_keys=True)) for r in changes.company_change_log(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_items_that_return(spark):
    def doc(*names):
        return json.dumps({"P1": {"@value": [{"n": n, "@updateTime": str(i)} for i, n in enumerate(names)]}})

    rows = [("k", None, None, doc("a", "b")), ("k", "1", "00", doc("b")), ("k", "1", "01", doc("b")), ("k", "2", "00", doc("b", "a")), ("other", "1", "00", doc("a"))]
    got = {(r.ds, r.hour, r.change, r.item) for r in change_log(spark.createDataFrame(rows, "key string, ds string, hour string, doc string")).collect()}
    assert got == {("1", "00", "removed", '{"n":"a"}'), ("2", "00", "added", '{"n":"a"}')}


def test_repaired_documents(spark, odd, tmp_path):
    store = read_table(spark, odd, "kg_store")
    rules, admission = entities.cleaning_rules(spark, odd), admission_rules(spark, odd)
    out, held = str(tmp_path / "store"), str(tmp_path / "held")
    got = {(r.key, r.code): (r.before, r.after) for r in changes.run_repair_documents(spark, store, odd, out, held).collect()}

    def faults(rows):
        table = spark.createDataFrame(rows, "key string, raw string, doc string")
        return violations(table, admission, id_cols=["key", "raw"]).collect()

    before = faults([(r.key, r.doc, r.doc) for r in store.collect()])
    failing = sorted({(r.key, r.raw) for r in before})
    clean = entities.clean_store(spark.createDataFrame(failing, "key string, doc string").coalesce(1), rules).collect()
    mended = {f: c.doc for f, c in zip(failing, clean, strict=True)}
    after = faults([(*f, d) for f, d in mended.items()])
    want = defaultdict(lambda: [set(), set()])
    for side, rows in enumerate((before, after)):
        for r in rows:
            want[r.key, r.code][side].add((r.prop, r.path, r.value))
    assert got == {k: (len(a), len(b)) for k, (a, b) in want.items()}
    assert any(b and not a for b, a in got.values())
    still = {(r.key, r.raw) for r in after}
    kept = Counter((r.key, mended.get((r.key, r.doc), r.doc)) for r in store.collect() if (r.key, r.doc) not in still)
    assert Counter((r.key, r.doc) for r in read_keyed_lines(spark, out).collect()) == kept
    assert {(r.key, r.doc) for r in spark.read.parquet(held).collect()} == {(k, mended[k, t]) for k, t in still}


def test_crawled_firms(spark, odd, tmp_path):
    out = str(tmp_path / "firms")
    got = {tuple(r) for r in crawl.run_build_firms(spark, odd, out).collect()}
    models = crawl._admitted(spark, odd).where("reject is null").collect()
    firms = {(r.kg_id, r.crawler_time) for r in models if r.model == "12348:basic_lawyer_info"}
    told = defaultdict(dict)
    for r in crawl.clean_crawl_records(spark, odd).collect():
        d = json.loads(r.doc)
        try:
            time = datetime.strptime(d.get("@crawler_time") or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if d.get("@type") == "lawfirm" and (d.get("@kg_id"), d["@crawler_time"]) in firms:
            for prop, value in d.items():
                if isinstance(value, str) and not prop.startswith("@"):
                    times = told[d["@kg_id"], prop]
                    times[time] = max(times.get(time, ""), value)
    want = set()
    for (kg_id, prop), times in told.items():
        starts = [t for before, t in zip([None, *sorted(times)], sorted(times)) if before is None or times[before] != times[t]]
        want |= {(kg_id, prop, times[a], a, b) for a, b in zip(starts, [*starts[1:], None])}
    assert got == want and any(r[4] for r in got)
    docs = read_keyed_lines(spark, out)
    checks = ["envelopes", "property_shapes"]
    assert violations(docs, admission_rules(spark, odd), checks=checks, id_cols=["key"]).count() == 0
    members = {(r.kg_id, r.member, r.end is None) for r in crawl.crawled_member_periods(spark, odd).collect() if r.prop == "P00000063"}
    written = set()
    for r in docs.collect():
        d = json.loads(r.doc)
        assert d["@kg_id"] == r.key
        for prop, p in d.items():
            if prop == "P00000063":
                written |= {(r.key, e["P00000065"], e["@endTime"] == "unknown") for e in p["@history"]}
                assert len(p["@value"]) == sum(e["@endTime"] == "unknown" for e in p["@history"])
            elif not prop.startswith("@"):
                assert p["@history"][-1]["@value"] == p["@value"] and p["@history"][-1]["@endTime"] == "unknown"
    assert written == members


def test_seeds_from_the_store(spark, sf001):
    got = codes.refresh_code_seeds(spark, sf001)
    assert got.schema == read_table(spark, sf001, "code_seeds").schema
    got = got.collect()
    dates = {r.raw: r.date for r in cleaning.normalize_dates(spark, sf001).collect()}
    valid = {r.raw for r in cleaning.audit_credit_codes(spark, sf001).collect() if r.verdict == "valid" and r.kind == "sc"}
    regions = defaultdict(set)
    for r in read_table(spark, sf001, "kg_store").collect():
        d = load(r.doc) or {}
        code, founded = ((d.get(p) if isinstance(d.get(p), dict) else {}).get("@value") for p in ("P00000002", "P00000006"))
        if isinstance(code, str) and code in valid and code.upper().startswith("91"):
            regions[code[2:8]].add((str(dates.get(founded) or "") if isinstance(founded, str) else "", code.upper()))
    want = {g: (max((d, c[8:14]) for d, c in held)[1], len({c for _, c in held})) for g, held in regions.items()}
    assert {r.region: (r.prefix, r.weight) for r in got} == want
    assert [r.region for r in sorted(got, key=lambda r: r["rank"])] == sorted(want, key=lambda g: (-want[g][1], g))
    assert all(len(r.prefix) == 6 and set(r.prefix) <= set(K.ORG_ALPHABET) for r in got)


def test_rotation_groups(spark):
    from pyspark.sql import functions as F

    from entitykit.operators.seeds import rotation_group

    ranks = [1, 20, 21, 50, 51, 230, 231, 650, 651, 710, 711]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in ranks], "r int").select(rotation_group(F.col("r"))).collect()]
    assert got == ["A1", "A1", "B1", "B1", "B2", "B7", "C1", "C14", "D1", "D60", "D1"]
