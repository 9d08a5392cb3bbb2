"""Packed matrices give every document back, and rows are as full as best fit makes them."""

import random

import numpy as np

from entitykit.llm import token_rows as T

TEXTS = [(1, "short"), (2, None), (3, ""), (4, "é😀" * 3000), (5, "x" * 255), (6, "x" * 256), (7, "short"), (None, "no id")]


def brute_best_fit(sizes, capacity):
    rooms, placed = [], []
    for size in sizes:
        fits = [room for room in rooms if room >= size]
        placed.append(min(fits) if fits else capacity)
        if fits:
            rooms.remove(min(fits))
        if placed[-1] > size:
            rooms.append(placed[-1] - size)
    return placed


def test_segment_tree_finds_the_tightest_row():
    rng = random.Random(1)
    for capacity in (1, 7, 64, 100):
        sizes = sorted((rng.randint(1, capacity) for _ in range(300)), reverse=True)
        placed = T.best_fit_decreasing(sizes, capacity)
        assert [capacity - start for _, start in placed] == brute_best_fit(sizes, capacity)
        used = {}
        for size, (row, start) in zip(sizes, placed):
            assert used.get(row, 0) == start
            used[row] = start + size
        assert max(used.values()) <= capacity


def test_round_trip(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string")
    matrices = T.pack_tokens(docs.coalesce(1), row_tokens=256, shard_tokens=2000).toPandas()
    assert len(matrices) > 1
    found = {}
    for _, m in matrices.iterrows():
        found |= {k: T.byte_text(v) for k, v in T.unpack(m).items()}
        positions = np.frombuffer(m["positions"], dtype=np.uint16).reshape(m["rows"], 256)
        for s in m["segments"]:
            assert positions[s["row"], s["start"] : s["start"] + s["size"]].tolist() == list(range(s["size"]))
            assert s["start"] in m["cu_seqlens"][s["row"]] and s["start"] + s["size"] in m["cu_seqlens"][s["row"]]
    assert found == {None if i is None else str(i): t or "" for i, t in TEXTS}


def test_no_documents(spark):
    assert T.pack_tokens(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
