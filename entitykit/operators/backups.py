"""Snapshot retention for hourly store backups named ``<store>.BAK.YYYY-MM-DD.HH``.

Policy: every snapshot up to 25 hours old stays; from 26 to 720 hours only each day's
latest snapshot stays (the day's latest is taken over all its snapshots, recent ones
included); from 721 hours on every snapshot goes.  The work is a window over at most
24 rows per store and day, so it partitions by store and day and never gathers the
listing in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_NAME = r"^(.+)\.BAK\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{2})$"
RECENT_HOURS = 25
MAX_HOURS = 720


def snapshots(listing: DataFrame, path_col: str = "path", keep: tuple[str, ...] = ()) -> DataFrame:
    """Listing rows that are snapshots, with ``store`` and ``snapshot`` (the named hour).

    The live store, ``._COPYING_`` and ``.tmp.`` entries, impossible dates and hours
    outside 00..23 are not snapshots.  ``keep`` names further columns to carry along.
    """
    seg = F.element_at(F.split(F.col(path_col), "/"), -1)
    day = F.try_to_date(F.regexp_extract(seg, SNAPSHOT_NAME, 2), "yyyy-MM-dd")
    hour = F.regexp_extract(seg, SNAPSHOT_NAME, 3)
    ok = seg.rlike(SNAPSHOT_NAME) & day.isNotNull() & (hour.cast("int") <= 23)
    snap = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"), F.lit(0), F.lit(0))
    return listing.where(ok).select(
        F.col(path_col).alias("path"),
        F.regexp_extract(seg, SNAPSHOT_NAME, 1).alias("store"),
        snap.alias("snapshot"),
        *keep,
    )


def with_age(snaps: DataFrame, as_of: str) -> DataFrame:
    """Adds ``age``: whole hours from the snapshot to ``as_of``, rounded down."""
    secs = F.timestamp_diff("SECOND", F.col("snapshot"), F.lit(as_of).cast("timestamp_ntz"))
    return snaps.withColumn("age", F.floor(secs / 3600).cast("int"))


def thin(snaps: DataFrame, as_of: str, recent_hours: int = RECENT_HOURS, max_hours: int = MAX_HOURS) -> DataFrame:
    """``keep`` or ``delete`` for every snapshot under the retention policy."""
    day = Window.partitionBy("store", F.to_date("snapshot"))
    latest = F.col("snapshot") == F.max("snapshot").over(day)
    aged = with_age(snaps, as_of)
    keep = (F.col("age") <= recent_hours) | ((F.col("age") <= max_hours) & latest)
    return aged.select("path", "store", "snapshot", "age", F.when(keep, "keep").otherwise("delete").alias("action"))


def expired(snaps: DataFrame, as_of: str, max_hours: int = MAX_HOURS) -> DataFrame:
    """Snapshots older than ``max_hours``, removed whatever their day."""
    return with_age(snaps, as_of).where(F.col("age") > max_hours).select("path", "store", "snapshot", "age")


def extents(snaps: DataFrame) -> DataFrame:
    """Per store and day: the day's latest snapshot and the store's oldest overall."""
    per_day = snaps.groupBy("store", F.to_date("snapshot").alias("day")).agg(
        F.max("snapshot").alias("latest"), F.min("snapshot").alias("_first")
    )
    return per_day.select(
        "store", "day", "latest", F.min("_first").over(Window.partitionBy("store")).alias("oldest")
    )


def _age_hours(ts: F.Column, as_of: str) -> F.Column:
    secs = F.timestamp_diff("SECOND", ts, F.lit(as_of).cast("timestamp_ntz"))
    return F.floor(secs / 3600)


def thin_snapshot_table(
    df: DataFrame,
    ts_col: str,
    as_of: str,
    keys: tuple[str, ...] = (),
    recent_hours: int = RECENT_HOURS,
    max_hours: int = MAX_HOURS,
) -> DataFrame:
    """Rows of a table of hourly snapshots that the retention policy keeps.

    The decision is made on the distinct snapshot hours only (per ``keys``), then applied
    to the rows with a semi join on the hour, so the window never sees the rows
    themselves; with the table partitioned by snapshot hour the join prunes whole
    partitions.
    """
    hours = df.select(*keys, F.col(ts_col).alias("_ts")).distinct()
    day = Window.partitionBy(*keys, F.to_date("_ts"))
    marked = hours.select(
        *keys, "_ts",
        (F.col("_ts") == F.max("_ts").over(day)).alias("_latest"),
        _age_hours(F.col("_ts"), as_of).alias("_age"),
    )
    keep = (F.col("_age") <= recent_hours) | ((F.col("_age") <= max_hours) & F.col("_latest"))
    kept = marked.where(keep).select(*keys, F.col("_ts").alias(ts_col))
    return df.join(kept, [*keys, ts_col], "left_semi")


def expire_snapshot_table(df: DataFrame, ts_col: str, as_of: str, max_hours: int = MAX_HOURS) -> DataFrame:
    """Rows of a snapshot table younger than ``max_hours``; a plain filter on the snapshot
    column, so a table partitioned by it is pruned at the scan."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {max_hours + 1} HOURS")
    return df.where(F.col(ts_col) > cutoff)
