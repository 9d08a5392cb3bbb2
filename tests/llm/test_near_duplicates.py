"""Groups equal those of comparing every two documents' full shingle sets."""

import random
import re

from entitykit.llm import near_duplicates as N


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = {i: shingles(t) for i, t in docs if i is not None}
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sets, label


def test_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: f"w{rng.randint(0, 5000)}"
    docs = []
    for group in range(12):
        base = [word() for _ in range(rng.randint(6, 120))]
        for _ in range(rng.randint(1, 12)):
            own = [w if rng.random() > 0.012 * (group % 4) else word() for w in base]
            docs.append((len(docs), " ".join(own)))
    docs += [(500, None), (501, ""), (502, " \t\n"), (503, "One two"), (504, "one  TWO\n"), (505, "É a"), (506, "é a"), (507, "x" * 400_000), (None, "one two")]
    rng.shuffle(docs)
    monkeypatch.setattr(N, "BLOCK_DOCS", 3)  # cuts the larger groups into blocks
    got = N.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    sets, label = brute(docs)
    assert len(got) == len(docs)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)


def test_no_documents(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
