"""Shards are even in bytes, whole and numbered without gaps, whatever the sizes of copies and texts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from entitykit.llm import balanced_shards as B


def check(rows, sharded, shards, slack):
    assert sorted((r.doc_id, r.text or "") for r in sharded) == sorted((i, t or "") for i, t in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in sharded:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    goal = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - goal) <= slack for s in range(shards))


def test_even_with_a_hot_text_and_long_texts(spark):
    rng = random.Random(3)
    rows = [(i, "the same text ü" if i % 3 == 0 else "x" * rng.randint(0, 60) + str(i)) for i in range(6000)]
    rows += [(9000, "é" * 3000), (9001, None), (9002, ""), (9003, "long " * 500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sharded = B.balanced_shards(docs, shards=7).collect()
    largest = 6001
    check(rows, sharded, 7, largest)
    # copies stay in neighbouring shards
    hot = sorted({r.shard for r in sharded if r.text == "the same text ü"})
    assert hot == list(range(hot[0], hot[-1] + 1)) and len(hot) < 6


def test_numbered_in_parts(spark, monkeypatch):
    rows = [(i, f"text {i % 50}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = B.balanced_shards(docs, shards=4).collect()
    monkeypatch.setattr(B, "ROWS_PER_PART", 40)
    parts = B.balanced_shards(docs, shards=4).collect()
    check(rows, parts, 4, 20)
    assert sorted(whole) == sorted(parts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", 5, "b")] * 9 + [(None, None, None, None)], "doc_id bigint, text string, shard int, _text string")
    sharded = B.balanced_shards(docs, shards=3)
    assert sharded.columns == ["doc_id", "text", "_text", "size", "shard", "slot"]
    assert sharded.where("_text = 'b'").count() == 9 and sharded.count() == 10
    assert B.balanced_shards(docs.where("false"), shards=3).count() == 0


def test_no_python_on_the_way(spark, sf001):
    sharded = B.shard_documents(spark, sf001)
    assert "Python" not in sharded._jdf.queryExecution().toString()
    assert sharded.select(F.sum("size")).first()[0] > 0
