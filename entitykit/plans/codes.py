"""Credit-code jobs: the seed rotation, candidate expansion and the lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.functions import codes as K
from entitykit.functions import values as V
from entitykit.operators import seeds as S
from entitykit.operators.documents import parsed, top_text
from entitykit.plans.cleaning import audit_credit_codes
from entitykit.session import fresh_dir, stage
from entitykit.sources.sinks import publish
from entitykit.sources.tables import read_documents, read_table, table_path

DEFAULT_AS_OF = "2024-04-01"
DEFAULT_RUN_AT = "2024-04-01 06:00:00"
DEFAULT_USER = "entitykit"


def due_seeds(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeds due on ``as_of`` under the 1, 7, 14 and 60 day rotations."""
    return S.due_rows(read_table(spark, root, "code_seeds"), as_of)


def reverse_seed_rank(spark: SparkSession, root: str) -> DataFrame:
    """Seeds with their priority order reversed."""
    return S.reverse_rank(read_table(spark, root, "code_seeds"))


def expand_seed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every checksum-valid credit code of every seed."""
    return S.expand_candidates(read_table(spark, root, "code_seeds"))


def code_request_messages(
    spark: SparkSession, root: str, run_at: str = DEFAULT_RUN_AT, user: str = DEFAULT_USER
) -> DataFrame:
    """Lookup requests for the valid credit codes already in the store."""
    audit = audit_credit_codes(spark, root)
    valid = audit.where((F.col("verdict") == "valid") & (F.col("kind") == "sc")).select(
        F.upper("raw").alias("code")
    )
    return S.request_messages(valid, run_at, user)


def daily_candidates(seeds: DataFrame, as_of: str, run_at: str, user: str) -> DataFrame:
    """The day's due seeds expanded to candidates and wrapped as request messages."""
    due = S.due_rows(seeds, as_of)
    tasks = S.expansion_tasks(due)
    return S.request_messages(S.expand_candidates(due, tasks), run_at, user, tasks=tasks)


def daily_code_requests(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, run_at: str = DEFAULT_RUN_AT, user: str = DEFAULT_USER
) -> DataFrame:
    """The day's lookup requests for credit-code candidates."""
    return daily_candidates(read_table(spark, root, "code_seeds"), as_of, run_at, user)


def run_daily_code_requests(
    spark: SparkSession, seed_root: str, as_of: str, user: str, sink: dict, run_at: str | None = None
) -> DataFrame:
    """The daily job: one timestamp for the run, each message published once.

    The messages are written to a table below the work folder first, so a retried
    publish sends the same set and nothing is recomputed with a new timestamp.
    """
    stamp = run_at or _now(spark)
    return _publish_once(daily_candidates(read_table(spark, seed_root, "code_seeds"), as_of, stamp, user), sink)


def run_stored_code_requests(spark: SparkSession, root: str, user: str, sink: dict, run_at: str | None = None) -> DataFrame:
    """Publishes one lookup request for each valid credit code in the store."""
    return _publish_once(code_request_messages(spark, root, run_at or _now(spark), user), sink)


def registered_companies(store: DataFrame) -> DataFrame:
    """``(code, founded)`` of every stored document with a valid credit code."""
    docs = parsed(store).select(top_text(F.col("v"), "P00000002").alias("raw"), top_text(F.col("v"), "P00000006").alias("date"))
    text = V.date_text(F.col("date"))
    return docs.where((K.audit_code(F.col("raw")) == "valid") & (K.code_kind(F.col("raw")) == "sc")).select(
        F.upper("raw").alias("code"), F.when(V.date_valid(text), V.date_value(text)).alias("founded")
    )


def run_refresh_seeds(spark: SparkSession, store: DataFrame, out_root: str) -> DataFrame:
    """Writes the seeds of the store's companies as a new seed table below ``out_root``."""
    path = table_path(out_root, "code_seeds")
    S.seeds_of_companies(registered_companies(store)).write.parquet(path)
    return read_table(spark, out_root, "code_seeds")


def refresh_code_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seeds that follow where companies are registered now, ready for the daily requests."""
    return run_refresh_seeds(spark, read_documents(spark, root, "kg_store"), fresh_dir(spark, "code-seeds"))


def _now(spark: SparkSession) -> str:
    return spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).first()[0]


def _publish_once(messages: DataFrame, sink: dict) -> DataFrame:
    out = stage(messages, "code-requests")
    publish(out, sink)
    return out


# DuckDB reference for due_seeds on 2024-04-01 (1,400 days after 2020-06-01).
DUE_SEEDS_SQL = """
WITH d AS (SELECT date_diff('day', DATE '2020-06-01', DATE '2024-04-01') AS n)
SELECT s.region, s.prefix, s.weight, s.rank, s.grp
FROM code_seeds s JOIN d ON TRUE
WHERE contains(s.grp, 'A')
   OR s.grp = 'B' || CAST(((d.n - 1) % 7 + 7) % 7 + 1 AS VARCHAR)
   OR s.grp = 'C' || CAST(((d.n - 1) % 14 + 14) % 14 + 1 AS VARCHAR)
   OR s.grp = 'D' || CAST(((d.n - 1) % 60 + 60) % 60 + 1 AS VARCHAR)
"""

# DuckDB reference for reverse_seed_rank.
REVERSE_SEED_RANK_SQL = """
SELECT region, prefix, weight, CAST(4936 - rank AS INTEGER) AS rank, grp FROM code_seeds
"""
