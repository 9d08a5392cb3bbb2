"""Queries against brute-force versions written in plain Python from the rules, over the
odd tables (nulls, repeated rows, repeated keys)."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from entitykit.plans import admission, linking

CHECKS = ["envelopes", "property_shapes", "struct_values", "vocabulary", "date_values",
          "repeated_members", "duplicate_history"]
DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def cj(x):
    return json.dumps(x, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def load(s):
    try:
        return json.loads(s)
    except ValueError:
        return None


def brute_admission(root):
    ref = pd.read_parquet(os.path.join(root, "kg_refresh.parquet"))
    checked = set(pd.read_parquet(os.path.join(root, "field_aliases.parquet")).prop)
    vocab = pd.read_parquet(os.path.join(root, "prop_vocab.parquet"))
    allowed = {}
    for p, v in zip(vocab.prop, vocab.value):
        allowed.setdefault(p, set()).add(v)
    out = {k: set() for k in CHECKS}
    for ds, hour, key, doc in zip(ref.ds, ref.hour, ref.key, ref.doc):
        base = (ds, hour, key)
        d = load(doc)
        if not isinstance(d, dict):
            out["envelopes"].add(base + ("002", None, "$", None))
            continue
        for f in ["@kg_id", "@type", "@creatTime"]:
            if f not in d:
                out["envelopes"].add(base + ("003", f, f, None))
            elif d[f] is None:
                out["envelopes"].add(base + ("011", f, f, None))
        for p, pv in d.items():
            hist = pv.get("@history") if isinstance(pv, dict) else None
            hl = hist if isinstance(hist, list) else None
            if p in checked:
                if not isinstance(pv, dict):
                    out["property_shapes"].add(base + ("004", p, p, cj(pv)))
                else:
                    if "@value" not in pv:
                        out["property_shapes"].add(base + ("006", p, p, None))
                    elif pv["@value"] is None:
                        out["property_shapes"].add(base + ("009", p, p + "/@value", "null"))
                    if "@history" in pv and hl is None:
                        out["property_shapes"].add(base + ("007", p, p + "/@history", cj(pv["@history"])))
                    for i, e in enumerate(hl or []):
                        if not isinstance(e, dict):
                            out["property_shapes"].add(base + ("008", p, f"{p}/@history/{i}", cj(e)))
                        else:
                            for k, x in e.items():
                                if x is None:
                                    out["property_shapes"].add(base + ("010", p, f"{p}/@history/{i}/{k}", "null"))
            if not isinstance(pv, dict):
                continue
            if p == "P00000012":
                if "@structValue" in pv and pv["@structValue"] is None:
                    out["struct_values"].add(base + ("005", p, p + "/@structValue", "null"))
                for i, e in enumerate(hl or []):
                    if isinstance(e, dict) and "@structValue" in e and e["@structValue"] is None:
                        out["struct_values"].add(base + ("005", p, f"{p}/@history/{i}/@structValue", "null"))
            val = pv.get("@value")
            if p in ("P00000003", "P00000011"):
                if isinstance(val, str) and val not in allowed.get(p, set()):
                    out["vocabulary"].add(base + (p, p, p + "/@value", val))
                for i, e in enumerate(hl or []):
                    if isinstance(e, dict) and isinstance(e.get("@value"), str) and e["@value"] not in allowed.get(p, set()):
                        out["vocabulary"].add(base + (p, p, f"{p}/@history/{i}/@value", e["@value"]))
            for code in ("P00000022", "P00000023"):
                for where, lst in (("@value", val if isinstance(val, list) else []), ("@history", hl or [])):
                    for i, r in enumerate(lst):
                        if isinstance(r, dict) and isinstance(r.get(code), str) and r[code] not in allowed.get(code, set()):
                            out["vocabulary"].add(base + (code, p, f"{p}/{where}/{i}/{code}", r[code]))
            if p in admission.AdmissionRules([]).date_props:
                def bad(s):
                    return isinstance(s, str) and s != "NONE" and not DATE.match(s)

                if bad(val):
                    out["date_values"].add(base + ("P00000006", p, p + "/@value", val))
                for i, e in enumerate(hl or []):
                    if isinstance(e, dict) and bad(e.get("@value")):
                        out["date_values"].add(base + ("P00000006", p, f"{p}/@history/{i}/@value", e["@value"]))
            if hl is not None and p in ("P00000015", "P00000018"):
                pay = [cj({k: x for k, x in e.items() if k not in ("@startTime", "@endTime", "@updateTime")})
                       if isinstance(e, dict) else cj(e) for e in hl]
                if len(set(pay)) < len(pay):
                    out["repeated_members"].add(base + ("P00000099", p, p + "/@history", None))
            if hl is not None and p != "P00000095":
                c = [cj(e) for e in hl]
                if len(set(c)) < len(c):
                    out["duplicate_history"].add(base + ("P00000098", p, p + "/@history", None))
    return out


@pytest.fixture(scope="module")
def expected_violations(odd):
    return brute_admission(odd)


@pytest.mark.parametrize("check", CHECKS)
def test_admission_check_matches_brute_force(spark, odd, expected_violations, check):
    got = {tuple(r) for r in getattr(admission, "check_" + check)(spark, odd).collect()}
    assert got == expected_violations[check]


def whole_date(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    try:
        y, m, d = map(int, s.split("-"))
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_best_partner_match_matches_brute_force(spark, odd):
    pc = pd.read_parquet(os.path.join(odd, "partner_companies.parquet"))
    source = {}
    for i, n, c, s in zip(pc.id, pc.name, pc.certification, pc.status):
        if pd.notna(c) and c == 1 and pd.notna(s) and s != 2:
            n = "NONE" if n is None else n
            if n != "":
                source[str(i)] = n
    store = pd.read_parquet(os.path.join(odd, "kg_store.parquet"))
    linked, index = set(), set()
    for raw in store.doc:
        d = load(raw)
        if not isinstance(d, dict) or not isinstance(d.get("@kg_id"), str):
            continue
        kg = d["@kg_id"]
        p93 = d.get("P00000093")
        for it in (p93.get("@value") or []) if isinstance(p93, dict) and isinstance(p93.get("@value"), list) else []:
            if isinstance(it, dict) and isinstance(it.get("id"), str):
                linked.add(it["id"])

        def attr(p):
            v = d.get(p)
            return v.get("@value") if isinstance(v, dict) and isinstance(v.get("@value"), str) else None

        st, fo, cc = attr("P00000011"), attr("P00000006"), attr("P00000002")
        p1 = d.get("P00000001")
        for e in p1.get("@history") if isinstance(p1, dict) and isinstance(p1.get("@history"), list) else []:
            if isinstance(e, dict) and isinstance(e.get("@value"), str):
                end = e.get("@endTime") if isinstance(e.get("@endTime"), str) else None
                index.add((e["@value"], kg, 1 if end == "unknown" else 2, end, st, fo, cc))
        p100 = d.get("P00000100")
        for a in p100.get("@value") if isinstance(p100, dict) and isinstance(p100.get("@value"), list) else []:
            if isinstance(a, str):
                index.add((a, kg, 2, None, st, fo, cc))

    def rank(r):
        _, kg, score, end, st, fo, cc = r
        e, f = whole_date(end), whole_date(fo)
        return (0 if st == "存续" else 1, score, (0, -e.toordinal()) if e else (1, 0),
                (0, -f.toordinal()) if f else (1, 0), 0 if cc is not None and len(cc) == 18 else 1, kg)

    by_name = {}
    for r in index:
        by_name.setdefault(r[0], []).append(r)
    expected = {(ext, min(by_name[n], key=rank)[1], n) for ext, n in source.items()
                if ext not in linked and n != "NONE" and n in by_name}
    got = {tuple(r) for r in linking.best_partner_match(spark, odd).collect()}
    assert got == expected
