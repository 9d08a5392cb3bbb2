"""Shop enrichment: shop entities with company links, and the ownership reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.operators import shops as S
from entitykit.sources.sinks import write_keyed_lines
from entitykit.sources.tables import read_documents, read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, root, "shop_lines"), read_table(spark, root, "kg_store")


def build_shop_entities(spark: SparkSession, root: str) -> DataFrame:
    """Shop entities with their owning company, known or not."""
    shops, store = _tables(spark, root)
    return S.shop_entities(shops, store).select("local_id", "name", "company_id", "company_name").distinct()


def run_build_shops(spark: SparkSession, shop_path_root: str, store_root: str, known_out: str, unknown_out: str) -> None:
    """The shop job: shop documents of known companies and of unknown ones, written apart."""
    shops = read_documents(spark, shop_path_root, "shop_lines")
    store = read_table(spark, store_root, "kg_store")
    # records that differ in any field that a document carries stay apart
    docs = S.shop_documents(S.shop_entities(shops, store)).distinct()
    write_keyed_lines(docs.where(F.col("known")), known_out)
    write_keyed_lines(docs.where(~F.col("known")), unknown_out)


def shops_with_company(spark: SparkSession, root: str) -> DataFrame:
    """Each shop row with the stored documents of its company."""
    return S.matched_rows(*_tables(spark, root))


def orphan_shops(spark: SparkSession, root: str) -> DataFrame:
    """Shop rows whose company is not in the store."""
    return S.orphan_rows(*_tables(spark, root))


def unknown_shop_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company keys referenced by shops but absent from the store."""
    return S.missing_keys(*_tables(spark, root))


def shop_counts_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Shop rows and distinct shops per company key."""
    return S.counts_per_company(*_tables(spark, root))


# DuckDB reference for unknown_shop_companies.
UNKNOWN_SHOP_COMPANIES_SQL = """
SELECT DISTINCT s.kgid FROM shop_lines s
WHERE NOT EXISTS (SELECT 1 FROM kg_store k WHERE k.key = s.kgid)
"""

# DuckDB reference for orphan_shops.
ORPHAN_SHOPS_SQL = """
SELECT DISTINCT s.kgid, s.doc FROM shop_lines s
WHERE NOT EXISTS (SELECT 1 FROM kg_store k WHERE k.key = s.kgid)
"""

# DuckDB reference for shops_with_company.
SHOPS_WITH_COMPANY_SQL = """
SELECT DISTINCT s.kgid, s.doc, k.doc AS company_doc FROM shop_lines s JOIN kg_store k ON k.key = s.kgid
"""
