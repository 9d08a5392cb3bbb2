"""Backup retention jobs over a listing of hourly store snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.operators import backups as B
from entitykit.session import fresh_dir
from entitykit.sources.sinks import write_table
from entitykit.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-31 12:00:00"


def thin_backups(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep or delete, for every snapshot, under the retention policy."""
    return B.thin(B.snapshots(read_table(spark, root, "backup_listing")), as_of)


def expired_backups(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Snapshots older than 720 hours."""
    return B.expired(B.snapshots(read_table(spark, root, "backup_listing")), as_of)


def backup_extents(spark: SparkSession, root: str) -> DataFrame:
    """Per store and day the latest snapshot, and per store the oldest."""
    return B.extents(B.snapshots(read_table(spark, root, "backup_listing")))


def run_thin_snapshot_table(spark: SparkSession, table: DataFrame, as_of: str, out: str, ts_col: str = "snapshot") -> DataFrame:
    """Writes the hours of ``table`` that the retention policy keeps to a new folder.

    Each hour is one version of the whole table, so its rows stay or go together.  The
    result is partitioned by the snapshot hour.
    """
    B.thin_snapshot_table(table, ts_col, as_of).write.partitionBy(ts_col).parquet(out)
    return spark.read.schema(table.schema).parquet(out).select(table.columns)


def thin_snapshot_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The backup sizes of the snapshot hours that the retention policy keeps."""
    sizes = B.snapshots(read_table(spark, root, "backup_listing"), keep=("bytes",)).select("snapshot", "store", "path", "bytes")
    return run_thin_snapshot_table(spark, sizes, as_of, fresh_dir(spark, "snapshot-table"))


def run_thin_backups(spark: SparkSession, listing: DataFrame, as_of: str, out_path: str) -> DataFrame:
    """The retention job: writes the snapshots marked ``delete`` as a removal list.

    The job decides; it does not remove files itself.  The list is what the storage
    team's removal step consumes, so only snapshots marked ``delete`` are ever removed.
    """
    plan = B.thin(B.snapshots(listing), as_of)
    write_table(plan.where(F.col("action") == "delete").select("path", "store", "snapshot", "age"), out_path)
    return spark.read.parquet(out_path)


_SNAPSHOTS_SQL = r"""
WITH seg AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name FROM backup_listing
), parts AS (
  SELECT path,
         regexp_extract(name, '^(.+)\.BAK\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{2})$', 1) AS store,
         TRY_CAST(regexp_extract(name, '^(.+)\.BAK\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{2})$', 2) AS DATE) AS day,
         TRY_CAST(regexp_extract(name, '^(.+)\.BAK\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{2})$', 3) AS INTEGER) AS hr
  FROM seg
  WHERE regexp_matches(name, '^(.+)\.BAK\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{2})$')
), snaps AS (
  SELECT path, store, CAST(day AS TIMESTAMP) + hr * INTERVAL 1 HOUR AS snapshot
  FROM parts WHERE day IS NOT NULL AND hr <= 23
), aged AS (
  SELECT path, store, snapshot,
         CAST(floor(epoch(TIMESTAMP '2024-03-31 12:00:00' - snapshot) / 3600) AS INTEGER) AS age
  FROM snaps
)
"""

# DuckDB reference for expired_backups at 2024-03-31 12:00.
EXPIRED_BACKUPS_SQL = _SNAPSHOTS_SQL + """
SELECT path, store, snapshot, age FROM aged WHERE age >= 721
"""

# DuckDB reference for thin_backups at 2024-03-31 12:00.
THIN_BACKUPS_SQL = _SNAPSHOTS_SQL + """
SELECT path, store, snapshot, age,
       CASE WHEN age <= 25
              OR (age <= 720 AND snapshot = max(snapshot) OVER (PARTITION BY store, CAST(snapshot AS DATE)))
            THEN 'keep' ELSE 'delete' END AS action
FROM aged
"""

# DuckDB reference for backup_extents.
BACKUP_EXTENTS_SQL = _SNAPSHOTS_SQL + """
SELECT store, CAST(snapshot AS DATE) AS day, max(snapshot) AS latest,
       min(min(snapshot)) OVER (PARTITION BY store) AS oldest
FROM aged GROUP BY store, CAST(snapshot AS DATE)
"""
