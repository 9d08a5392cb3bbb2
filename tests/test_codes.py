"""Check digits, candidate expansion against a brute-force version, and the rotation."""

from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from conftest import values
from entitykit.functions import codes as K
from entitykit.operators import seeds as S
from entitykit.plans.codes import daily_candidates

ORG_VALUES = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def py_org_check(body):
    s = sum(ORG_VALUES.index(c) * w for c, w in zip(body, K.ORG_WEIGHTS))
    c = 11 - s % 11
    return "0" if c == 11 else "X" if c == 10 else str(c)


def py_credit_check(body):
    s = sum(K.CREDIT_ALPHABET.index(c) * w for c, w in zip(body, K.CREDIT_WEIGHTS))
    return K.CREDIT_ALPHABET[(31 - s % 31) % 31]


def test_audit_examples(spark):
    cases = {
        "91420106MA49FXB046": "valid",
        "MA9F48799": "valid",
        "91420106MA49FXB047": "checksum",
        "91420106MA49FXI046": "alphabet",
        "81420106MA49FXB046": "pattern",
        "9142": "length",
        "ma9f48799": "alphabet",
        "91420106ma49fxb046": "valid",
    }
    df = values(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("s", K.audit_code(F.col("s"))).collect()}
    assert got == cases


def test_complete_examples(spark):
    df = values(spark, ["91420106MA49FXB04"])
    assert df.select(K.complete_credit(F.col("s"))).first()[0] == "91420106MA49FXB046"
    df = values(spark, ["MA9F4879", "MA9F487I", "ma9f4879"])
    got = [r[0] for r in df.select(K.complete_org(F.col("s"))).collect()]
    assert got == ["MA9F48799", "MA9F487I" + py_org_check("MA9F487I"), None]


def test_expansion_matches_brute_force(spark):
    seeds = spark.createDataFrame(
        [("420106", "MA49FX", 1, 1, "A"), ("420106", "MA49FX", 1, 1, "A"), ("110000", "mA49FX", 2, 2, "A"),
         ("110000", "MAO9FX", 2, 2, "A"), ("110000", "M", 3, 3, "A"), ("330100", "MA4", 3, 3, "A")],
        "region string, prefix string, weight bigint, rank int, grp string",
    )
    got = {(r.region, r.prefix, r.code) for r in S.expand_candidates(seeds).collect()}
    expected = set()
    for region, prefix in [("420106", "MA49FX"), ("110000", "mA49FX"), ("110000", "MAO9FX"), ("330100", "MA4")]:
        for combo in combinations_with_replacement(ORG_VALUES, 8 - len(prefix)):
            body = prefix + "".join(combo)
            if any(c not in ORG_VALUES for c in body):
                continue
            org = body + py_org_check(body)
            head = "91" + region + org
            if all(c in K.CREDIT_ALPHABET for c in head):
                expected.add((region, prefix, head + py_credit_check(head)))
    assert got == expected
    assert sum(1 for g in got if g[1] == "MA49FX") == 496
    audited = spark.createDataFrame([(c,) for _, _, c in got], "s string").select(K.audit_code(F.col("s")).alias("v"))
    assert {r.v for r in audited.collect()} == {"valid"}


def test_rotation_examples(spark):
    groups = ["A", "B7", "C14", "D60", "B5", "C5", "D19", "B1", None, "", "X3", "AB"]
    seeds = spark.createDataFrame([("1", "p", 1, 1, g) for g in groups], "region string, prefix string, weight bigint, rank int, grp string")
    day1 = {r.grp for r in S.due_rows(seeds, "2020-06-01").collect()}
    assert day1 == {"A", "B7", "C14", "D60", "AB"}
    day20 = {r.grp for r in S.due_rows(seeds, "2020-06-20").collect()}
    assert day20 == {"A", "B5", "C5", "D19", "AB"}


def test_reverse_rank_and_messages(spark):
    seeds = spark.createDataFrame([("1", "p", 1, 4936, "A"), ("1", "p", 1, 1, "A")],
                                  "region string, prefix string, weight bigint, rank int, grp string")
    assert sorted(r.rank for r in S.reverse_rank(seeds).collect()) == [0, 4935]
    codes = values(spark, ["X1", "X1", "X2"], "code string")
    msgs = S.request_messages(codes, "2024-04-01 06:00:00", "u").collect()
    assert len(msgs) == 2
    assert {m.time for m in msgs} == {"2024-04-01 06:00:00"}
    assert msgs[0].value.startswith('{"query":')


def test_requests_are_made_by_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    monkeypatch.setattr(S, "CODES_PER_TASK", 500)
    seeds = spark.createDataFrame([(f"4201{i:02}", "MA49FX", 1, 1, "A") for i in range(10)], "region string, prefix string, weight bigint, rank int, grp string")
    requests = daily_candidates(seeds, "2024-04-01", "2024-04-01 06:00:00", "u")
    sizes = [r["count"] for r in requests.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4960 and max(sizes) < 1000
