"""Store maintenance: parse checks, de-duplication, the line format and the property view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitykit.operators import documents as D
from entitykit.sources.sinks import write_keyed_lines
from entitykit.sources.tables import read_table


def parse_store_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row: does it parse as an object, and does its id match its key."""
    return D.check_documents(read_table(spark, root, "kg_store"))


def distinct_store_docs(spark: SparkSession, root: str) -> DataFrame:
    """The store without whole-row repeats; different documents under one key both stay."""
    return D.distinct_documents(read_table(spark, root, "kg_store"))


def store_as_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents as ``key<TAB>compact JSON`` lines."""
    return D.keyed_lines(read_table(spark, root, "kg_store"))


def decode_entity_properties(spark: SparkSession, root: str) -> DataFrame:
    """Per property of each stored document: value shape, history length, update time."""
    return D.decode_properties(read_table(spark, root, "kg_store"))


def write_store_lines(store: DataFrame, out_root: str, files: int | None = None) -> None:
    """Writes a store as line files, replacing the previous version at ``out_root``."""
    write_keyed_lines(D.keyed_lines(store), out_root, files=files)


# DuckDB reference for parse_store_documents.
PARSE_STORE_DOCUMENTS_SQL = """
WITH p AS (
  SELECT key, CASE WHEN coalesce(json_valid(doc), false) THEN json_type(doc) = 'OBJECT' ELSE false END AS ok, doc
  FROM kg_store
), k AS (
  SELECT key, ok, CASE WHEN ok AND json_type(doc, '$."@kg_id"') = 'VARCHAR' THEN json_extract_string(doc, '$."@kg_id"') END AS kg_id
  FROM p
)
SELECT key, ok, kg_id, coalesce(kg_id = key, false) AS matches FROM k
"""
