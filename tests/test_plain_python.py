"""Shop, history, store and monitoring tables against plain-Python versions over the odd tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from entitykit.plans import admission, crawl, history, linking, shops, store
from entitykit.sources.tables import read_table


def load(text):
    """The JSON value of a text; a marker no document equals when there is none."""
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return NotImplemented


def at(value, *path):
    for step in path:
        if isinstance(step, int):
            value = value[step] if isinstance(value, list) and len(value) > step else None
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def string(value):
    return value if isinstance(value, str) else None


def day(text):
    if isinstance(text, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            pass
    return None


def compact(value):
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


@pytest.fixture(scope="module")
def stored(spark, odd):
    """The distinct stored documents that are objects, as (key, text, document)."""
    rows = {(r.key, r.doc) for r in read_table(spark, odd, "kg_store").collect()}
    return [(k, t, load(t)) for k, t in rows if isinstance(load(t), dict)]


def same(df, want):
    got = Counter(tuple(r) for r in df.collect())
    assert got == Counter(want) and got


def shop(doc):
    record = at(load(doc), "P00000109", "@value", 0)
    found = re.search("mtId=([^&]*)", string(at(record, "P00000106")) or "")
    return record, (found and found[1]) or None


def test_shop_entities_and_counts(spark, odd, stored):
    lines = read_table(spark, odd, "shop_lines").collect()
    keys = {r.key for r in read_table(spark, odd, "kg_store").collect()}
    names = defaultdict(set)
    for key, _, d in stored:
        if string(at(d, "P00000001", "@value")) is not None:
            names[key].add(at(d, "P00000001", "@value"))
    want, counts = set(), defaultdict(lambda: [0, set()])
    for r in lines:
        record, shop_id = shop(r.doc)
        counts[r.kgid][0] += 1
        if shop_id:
            counts[r.kgid][1].add(shop_id)
            for company in names.get(r.kgid) or [None]:
                want.add((f"Meituan:{shop_id}", string(at(record, "P00000001")), company and r.kgid, company))
    same(shops.build_shop_entities(spark, odd), want)
    same(shops.shop_counts_per_company(spark, odd), [(k, n, len(ids), k in keys) for k, (n, ids) in counts.items()])


def test_shop_documents(spark, odd, tmp_path):
    known, unknown = str(tmp_path / "known"), str(tmp_path / "unknown")
    shops.run_build_shops(spark, odd, odd, known, unknown)
    found = set()
    for path in (known, unknown):
        for r in spark.read.text(path).collect():
            local_id, text = r[0].split("\t", 1)
            d = json.loads(text)
            assert d["@local_id"] == local_id and d["@type"] == ["organization", "shop"]
            assert not {"P00000001", "@updateTime", "@source"} & d.keys() and bool(d["P00000119"]) == (path == known)
            link = (d["P00000119"] or [{}])[0]
            found.add((local_id, d.get("P00000118"), link.get("id"), link.get("name")))
    assert found == {tuple(r) for r in shops.build_shop_entities(spark, odd).collect()}


def test_history_tables(spark, odd, stored):
    names, tenures = set(), set()
    for key, _, d in stored:
        for prop in ("P00000001", "P00000015", "P00000018"):
            entries = at(d, prop, "@history")
            for e in entries if isinstance(entries, list) else []:
                if not isinstance(e, dict):
                    continue
                start, end = string(e.get("@startTime")), string(e.get("@endTime"))
                if prop != "P00000001":
                    member = {k: v for k, v in e.items() if k not in ("@startTime", "@endTime", "@updateTime")}
                    tenures.add((key, prop, compact(member), string(e.get("P00000019")), start, end))
                elif string(e.get("@value")) is not None:
                    names.add((key, e["@value"], start, end))
    same(history.name_history_periods(spark, odd), [(k, n, day(s), day(e), e == "unknown") for k, n, s, e in names])
    same(history.member_tenure_table(spark, odd), [(*head, day(s), day(e)) for *head, s, e in tenures])


def shape(p):
    if not isinstance(p, dict):
        return "not_object"
    if "@value" not in p:
        return "absent"
    v = p["@value"]
    if v is None or isinstance(v, str):
        return "null" if v is None else "string"
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return "number"
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return "strings"
    return "records" if isinstance(v, list) and all(isinstance(x, dict) for x in v) else "other"


def test_store_tables(spark, odd, stored):
    want = []
    for key, _, d in stored:
        for prop, p in d.items():
            if not prop.startswith("@"):
                past = at(p, "@history")
                want.append((key, prop, shape(p), len(past) if isinstance(past, list) else None, string(at(p, "@updateTime"))))
    same(store.decode_entity_properties(spark, odd), want)

    def value(text):
        return text if load(text) is NotImplemented else compact(load(text))

    got = [(r.key, value(r.doc)) for r in store.distinct_store_docs(spark, odd).collect()]
    assert Counter(got) == Counter({(r.key, value(r.doc)) for r in read_table(spark, odd, "kg_store").collect()})


def test_link_reports(spark, odd):
    index = linking.entity_name_index(spark, odd).collect()
    known = {r.name for r in index} - {"NONE"}
    want = []
    for source, (scan, prop, _) in linking.SOURCES.items():
        records = scan(spark, odd).collect()
        links = {(r.ext_id, r.kg_id) for r in linking.L.stored_links(linking._entities(spark, odd), prop).collect()}
        linked = {e for e, _ in links}
        open_names = [r.name for r in records if r.ext_id not in linked]
        matchable = sum(n in known for n in open_names)
        want.append((source, len(records), len(records) - len(open_names), matchable, len(open_names) - matchable, len({k for _, k in links})))
    same(linking.link_coverage_by_source(spark, odd), want)
    held = defaultdict(set)
    for r in index:
        if r.score == 1:
            held[r.name].add(r.kg_id)
    ranked = sorted(held, key=lambda n: (-len(held[n]), n))[:100]
    same(linking.most_shared_company_names(spark, odd), [(n, len(held[n]), i + 1) for i, n in enumerate(ranked)])


def test_monitors(spark, odd):
    days = defaultdict(list)
    for r in crawl.admit_crawl_records(spark, odd).where("reject is null").collect():
        crawled = day((r.crawler_time or "")[:10])
        days[r.ds].append((date.fromisoformat(r.ds) - crawled).days if crawled else 0)
    want = [(ds, len(lags), sum(g >= 1 for g in lags), max((g for g in lags if g >= 1), default=None)) for ds, lags in days.items()]
    same(crawl.late_crawl_arrivals(spark, odd), want)
    codes = defaultdict(list)
    for r in admission.all_violations(spark, odd).collect():
        codes[r.ds, r.code].append(r.key)
    same(admission.violation_code_summary(spark, odd), [(*k, len(set(v)), len(v)) for k, v in codes.items()])
