"""Admission of refreshed documents: the per-check queries, the hourly report job and the
daily summary.

Each ``check_*`` query runs one check over every landed row; ``validate_refresh_hour``
runs all of them and reports, per failing entity, its codes and out-of-vocabulary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit import rules as R
from entitykit.operators.admission import AdmissionRules, violation_report, violations
from entitykit.session import spread
from entitykit.sources.sinks import partition_path, replace_partition
from entitykit.sources.tables import read_documents, read_partitions, read_table

VIOLATION_KEY = ["ds", "hour", "key", "code", "prop", "path", "value"]
VIOLATION_SCHEMA = "hour string, key string, code string, prop string, path string, value string, ds string"
REPORT_SCHEMA = "key string, codes array<string>, oov array<string>, ds string, hour string"


def admission_rules(spark: SparkSession, root: str) -> AdmissionRules:
    """Checked properties come from the alias table, allowed values from the vocabulary."""
    aliases = read_table(spark, root, "field_aliases")
    vocab = read_table(spark, root, "prop_vocab")
    return AdmissionRules(checked_props=R.checked_properties(aliases), vocab=R.vocabulary(vocab))


def _checked(spark: SparkSession, root: str, check: str) -> DataFrame:
    refresh = read_documents(spark, root, "kg_refresh")
    return violations(refresh, admission_rules(spark, root), checks=[check]).distinct()


def check_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are not JSON objects, or lack or null an entity header field."""
    return _checked(spark, root, "envelopes")


def check_property_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Checked properties that are not objects, lack or null their value, or hold bad history."""
    return _checked(spark, root, "property_shapes")


def check_struct_values(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose structured value is null, now or in history."""
    return _checked(spark, root, "struct_values")


def check_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Organisation types, statuses, ID documents and countries outside the vocabulary."""
    return _checked(spark, root, "vocabulary")


def check_date_values(spark: SparkSession, root: str) -> DataFrame:
    """Date values that are neither NONE nor date-shaped."""
    return _checked(spark, root, "date_values")


def check_repeated_members(spark: SparkSession, root: str) -> DataFrame:
    """Officer and shareholder histories listing one member twice with other dates."""
    return _checked(spark, root, "repeated_members")


def check_duplicate_history(spark: SparkSession, root: str) -> DataFrame:
    """Histories holding two identical entries."""
    return _checked(spark, root, "duplicate_history")


def all_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every violation row of every check over the whole landed table, de-duplicated."""
    refresh = read_documents(spark, root, "kg_refresh")
    return violations(refresh, admission_rules(spark, root)).distinct()


def refresh_hour_slice(spark: SparkSession, root: str, ds: str = "2024-03-01", hour: str = "00") -> DataFrame:
    """One landed hour of refreshed documents, unchanged, repeated rows kept."""
    return read_partitions(spark, root, "kg_refresh", ds=ds, hour=hour)


def validate_refresh(refresh: DataFrame, rules: AdmissionRules) -> DataFrame:
    """The admission report of a set of landed rows: one row per failing (ds, hour, key)."""
    viol = violations(refresh, rules, keep_check=True)
    return violation_report(viol)


def validate_refresh_hour(
    spark: SparkSession, root: str, ds: str | None = None, hour: str | None = None
) -> DataFrame:
    """Admission report for one landed hour, or for every hour (each separately) by default."""
    refresh = spread(read_partitions(spark, root, "kg_refresh", ds=ds, hour=hour))
    return validate_refresh(refresh, admission_rules(spark, root))


def run_validate_hour(spark: SparkSession, root: str, ds: str, hour: str, out_root: str) -> DataFrame:
    """The hourly admission job: reads the hour, checks it, and replaces that hour's report."""
    report = validate_refresh_hour(spark, root, ds, hour)
    replace_partition(report, ["ds", "hour"]).parquet(partition_path(out_root, ds=ds, hour=hour))
    report_cols = ["ds", "hour", "key", "codes", "oov"]
    written = spark.read.schema(REPORT_SCHEMA).parquet(out_root)
    return written.where((F.col("ds") == ds) & (F.col("hour") == hour)).select(*report_cols)


def summarize_violations(viol: DataFrame) -> DataFrame:
    """Per landing day and code: distinct failing entities and distinct violation rows."""
    distinct_rows = viol.select(*VIOLATION_KEY).distinct()
    return distinct_rows.groupBy("ds", "code").agg(
        F.countDistinct("key").alias("entities"), F.count(F.lit(1)).alias("locations")
    )


def violation_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality monitor: violations per landing day and code."""
    refresh = read_documents(spark, root, "kg_refresh")
    return summarize_violations(violations(refresh, admission_rules(spark, root)))


# DuckDB reference for refresh_hour_slice at its default hour.
REFRESH_HOUR_SLICE_SQL = """
SELECT ds, hour, key, doc FROM kg_refresh WHERE ds = '2024-03-01' AND hour = '00'
"""
