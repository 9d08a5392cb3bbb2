"""History repair jobs over the store, and the history tables published for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitykit.operators import history as H
from entitykit.sources.tables import read_table


def dedupe_entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Per document and property: which history entries survive de-duplication."""
    return H.dedupe_history(read_table(spark, root, "kg_store"))


def merge_member_tenures(spark: SparkSession, root: str) -> DataFrame:
    """Officer and shareholder stints merged across overlaps and gaps of up to 14 days."""
    return H.merge_tenures(read_table(spark, root, "kg_store"))


def reopen_empty_history(spark: SparkSession, root: str) -> DataFrame:
    """Member histories reopened because the current member list is empty."""
    return H.reopen_history(read_table(spark, root, "kg_store"))


def rebuild_current_values(spark: SparkSession, root: str) -> DataFrame:
    """Current values recomputed from open history entries."""
    return H.rebuild_current(read_table(spark, root, "kg_store"))


def name_history_periods(spark: SparkSession, root: str) -> DataFrame:
    """Company names as a slowly changing dimension."""
    return H.name_periods(read_table(spark, root, "kg_store"))


def member_tenure_table(spark: SparkSession, root: str) -> DataFrame:
    """Officer and shareholder tenures, one row per entry."""
    return H.tenure_table(read_table(spark, root, "kg_store"))
