"""Bins never overflow or hold conflicting documents, and take the tightest fit."""

import random
from collections import defaultdict

from entitykit.llm import packing as P


def test_tightest_compatible_bin():
    rng = random.Random(4)
    items = sorted(((rng.randint(1, 50), rng.choice("abbbb"), rng.randint(0, 40)) for _ in range(400)), reverse=True)
    bins = []
    for (size, source, cluster), (number, offset) in zip(items, P.best_fit(*map(list, zip(*items)), 50)):
        fits = [b for b in bins if b["room"] >= size and source not in b["sources"] and cluster not in b["clusters"]]
        if number == len(bins):
            assert not fits
            bins.append({"room": 50, "sources": set(), "clusters": set()})
        else:
            assert bins[number] in fits and bins[number]["room"] == min(b["room"] for b in fits)
        assert offset == 50 - bins[number]["room"]
        bins[number]["room"] -= size
        bins[number]["sources"].add(source)
        bins[number]["clusters"].add(cluster)


def test_whole_corpus_is_placed(spark):
    docs = [(i, "ab c" * (i % 50), f"s{i % 3}") for i in range(300)] + [(400, "é" * 500, "s1"), (401, None, None), (None, "x", "s1"), (1, "ab c", "s1")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    placed = P.pack_texts(table, capacity=256).collect()
    total, bins = defaultdict(int), defaultdict(list)
    for r in placed:
        total[r.doc_id] += r.size
        bins[r.bin_id].append((r.offset, r.size))
    want = defaultdict(int)
    for i, text, _ in docs:
        want[i] += len((text or "").encode())
    assert total == want
    for parts in bins.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 256
    assert P.pack_texts(table.where("false")).count() == 0
