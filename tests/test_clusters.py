"""Connected components: long chains, a hub group and isolated members (made-up ids)."""

from pyspark.sql import functions as F

from entitykit.plans.clusters import connected_components, shared_groups


def test_long_chain_and_hub(spark):
    n = 300
    chain = [(f"g{i}", f"e{i:04d}") for i in range(n)] + [(f"g{i}", f"e{i + 1:04d}") for i in range(n)]
    hub = [("hub", f"h{i:03d}") for i in range(50)]
    alone = [("solo", "z1")]
    df = spark.createDataFrame(chain + hub + alone, "group string, member string")
    labels = {r.member: r.label for r in connected_components(df).collect()}
    assert {labels[f"e{i:04d}"] for i in range(n + 1)} == {"e0000"}
    assert {labels[f"h{i:03d}"] for i in range(50)} == {"h000"}
    assert labels["z1"] == "z1"


def test_components_match_union_find(spark):
    import random

    rng = random.Random(7)
    rows = [(f"g{rng.randrange(40)}", f"m{rng.randrange(120):03d}") for _ in range(150)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, m in rows:
        a, b = find("G" + g), find(m)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for _, m in rows:
        groups.setdefault(find(m), set()).add(m)
    expected = {m: min(ms) for ms in groups.values() for m in ms}
    got = {r.member: r.label for r in connected_components(spark.createDataFrame(rows, "group string, member string")).collect()}
    assert got == expected


def test_groups_of_one_are_left_out(spark):
    rows = [("a", "m1"), ("a", "m1"), ("b", "m1"), ("b", "m2"), ("c", "m3")]
    got = shared_groups(spark.createDataFrame(rows, "group string, member string")).collect()
    assert sorted(map(tuple, got)) == [("b", "m1"), ("b", "m2")]
