"""Searches find most of the true neighbours, with exact scores and order."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from entitykit.llm import vector_search as V


def brute(rows, k):
    good = {i: np.array(v, dtype=float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in (i for i in good if i % 20 == 0):
        order = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)
        found[q] = order[:k]
    return found


def test_recall_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + rng.normal(size=12) * 0.4).tolist()) for i in range(1200)]
    rows = [(i, (np.array(v) / np.linalg.norm(v)).tolist()) for i, v in rows]
    rows += [(2000 + i, rows[5][1]) for i in range(60)]  # more copies than a result holds
    rows += [(3000, None), (3020, [0.0] * 12), (3040, [float("nan")] * 12), (3060, [None] * 12), (None, rows[1][1]), (3080, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in V.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((-r.score, r.vec_id))
    want = brute(rows, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    assert got[2000][0][1] == 5 and [i for _, i in got[2000]][1:5] == [2001, 2002, 2003, 2004]


def test_fewer_candidates_than_asked_for_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.5]), (2, [3.0, 0.5])], "vec_id bigint, embedding array<float>")
    assert [(r.vec_id, r.score) for r in V.search(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect()] == [(2, 4.0), (1, 2.0)]
    assert V.search(table.where("false"), F.lit(True)).count() == 0


def test_each_length_is_searched_by_itself(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 0.5]), (2, [3.0, 0.5]), (20, [1.0, 0.0, 2.0]), (21, [2.0, 1.0, 1.0]), (40, [1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = V.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 2, 4.0), (0, 1, 2.0), (20, 21, 4.0)]


@pytest.mark.parametrize("n", [2000, 16000])
@pytest.mark.parametrize("varied", [False, True])
def test_recall_on_noise_of_equal_and_varied_length(spark, n, varied):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 32))
    x *= (rng.lognormal(0, 0.5, size=n) if varied else 1 / np.linalg.norm(x, axis=1))[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(n), "embedding": x.tolist()}))
    found = V.search(table, F.col("vec_id") % 400 == 0).toPandas()
    hits = [len({*own["vec_id"]} & {*np.argsort(-np.r_[x[:q] @ x[q], -np.inf, x[q + 1 :] @ x[q]])[:20]}) / 20 for q, own in found.groupby("query_id")]
    assert len(hits) == n // 400 and np.mean(hits) >= 0.9


def test_a_visit_takes_the_same_room_in_any_number_of_cells():
    rng = np.random.default_rng(1)
    first, second, counts = rng.normal(size=200), rng.normal(size=200), rng.integers(0, 9, size=200 * 200)
    depths, steps = V.visited_cells(first, second, counts, 0.6 * counts.sum())
    assert depths.nbytes + steps.nbytes == 400
    seen = steps[None, :] < depths[:, None]
    assert 0.6 <= counts.reshape(200, 200)[seen].sum() / counts.sum() < 0.61
    # what is visited lies nearer than what is not, but for the width of a step
    far = first[:, None] + second[None, :]
    assert far[seen].mean() < far[~seen].mean() and seen[far < np.quantile(far, 0.4)].all()
