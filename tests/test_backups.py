"""Retention boundaries: ages 25, 26, 720 and 721 hours, as and as not the day's latest."""

import datetime as dt

from entitykit.operators import backups as B
from entitykit.plans.backups import run_thin_snapshot_table

AS_OF = "2024-03-31 12:00:00"


def listing(spark, hours_back):
    base = dt.datetime(2024, 3, 31, 12)
    rows = []
    for h in hours_back:
        t = base - dt.timedelta(hours=h)
        rows.append((f"/b/main.BAK.{t:%Y-%m-%d}.{t:%H}", 1, t))
    rows += [("/b/main", 1, base), ("/b/main.BAK.2024-03-01.05._COPYING_", 1, base),
             ("/b/main.BAK.2024-02-30.05", 1, base), ("/b/main.BAK.2024-03-01.24", 1, base)]
    return spark.createDataFrame(rows, "path string, bytes bigint, modified timestamp_ntz")


def test_boundaries(spark):
    # 25 and 26 hours back fall on 03-30 at 11:00 and 10:00; 12:00 that day is the latest
    # 720/721 back fall on 03-01 at 12:00 and 11:00; 23:00 that day is the latest
    hours = [24, 25, 26, 36 + 11, 720, 721, 720 - 11, 800]
    plan = {r.age: r.action for r in B.thin(B.snapshots(listing(spark, hours)), AS_OF).collect()}
    assert plan[25] == "keep" and plan[24] == "keep"
    assert plan[26] == "delete"
    assert plan[720] == "delete" and plan[709] == "keep"
    assert plan[721] == "delete" and plan[800] == "delete"
    assert len(plan) == len(hours)
    expired = {r.age for r in B.expired(B.snapshots(listing(spark, hours)), AS_OF).collect()}
    assert expired == {721, 800}


def test_extents(spark):
    ext = B.extents(B.snapshots(listing(spark, [1, 2, 30]))).collect()
    assert len(ext) == 2
    assert len({r.oldest for r in ext}) == 1


def test_snapshot_table_forms(spark):
    base = dt.datetime(2024, 3, 31, 12)
    hours = [0, 25, 26, 40, 720, 721, 900]
    rows = [(base - dt.timedelta(hours=h), f"k{j}", "doc") for h in hours for j in range(3)]
    table = spark.createDataFrame(rows, "snapshot_ts timestamp_ntz, key string, doc string")
    kept = B.thin_snapshot_table(table, "snapshot_ts", AS_OF)
    listing = [(f"/b/s.BAK.{(base - dt.timedelta(hours=h)):%Y-%m-%d.%H}", 1, base) for h in hours]
    plan = B.thin(B.snapshots(spark.createDataFrame(listing, "path string, bytes bigint, modified timestamp_ntz")), AS_OF)
    keep_hours = {r.snapshot for r in plan.where("action = 'keep'").collect()}
    assert {r.snapshot_ts for r in kept.collect()} == keep_hours
    assert kept.count() == 3 * len(keep_hours)
    young = B.expire_snapshot_table(table, "snapshot_ts", AS_OF)
    assert {int((base - r.snapshot_ts).total_seconds() // 3600) for r in young.collect()} == {0, 25, 26, 40, 720}


def test_whole_hours_are_thinned(spark, tmp_path):
    hours = ["2024-03-31 11:00", "2024-03-30 10:00", "2024-03-30 11:00", "2024-03-29 22:00", "2024-03-29 23:00", "2024-02-01 05:00"]
    table = spark.createDataFrame([(h, s) for h in hours for s in ("a", "b")], "snapshot string, store string").selectExpr(
        "cast(snapshot as timestamp_ntz) snapshot", "store"
    )
    kept = run_thin_snapshot_table(spark, table, AS_OF, str(tmp_path / "once"))
    # the 30th 11:00 is 25 hours old; 10:00 is not the last hour of its day
    assert sorted((str(r.snapshot)[:16], r.store) for r in kept.collect()) == sorted((hours[i], s) for i in (0, 2, 4) for s in "ab")
    assert run_thin_snapshot_table(spark, kept, AS_OF, str(tmp_path / "twice")).exceptAll(kept).count() == 0
