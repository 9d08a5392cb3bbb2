"""ID mapping jobs and their intermediate tables, for the partner, CRM and review sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitykit.functions.text import clean_company_name
from entitykit.operators import linking as L
from entitykit.operators.documents import entity_docs
from entitykit.plans.entities import run_clean_store
from entitykit.session import fresh_dir, stage
from entitykit.sources.sinks import write_keyed_lines
from entitykit.sources.tables import read_documents, read_keyed_lines, read_store, read_table

DEFAULT_AS_OF = "2024-04-01"


def _entities(spark: SparkSession, root: str) -> DataFrame:
    return entity_docs(read_documents(spark, root, "kg_store"))


def partner_source(spark: SparkSession, root: str) -> DataFrame:
    return L.source_records(read_table(spark, root, "partner_companies"), where=L.partner_filter())


def crm_source(spark: SparkSession, root: str) -> DataFrame:
    return L.source_records(read_table(spark, root, "crm_accounts"))


def review_source(spark: SparkSession, root: str) -> DataFrame:
    return L.source_records(read_table(spark, root, "review_companies"), name_col="full_name")


# source name -> (scan, link property, resolve policy)
SOURCES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str, str]] = {
    "partner": (partner_source, L.PARTNER_PROP, "best"),
    "crm": (crm_source, L.CRM_PROP, "best"),
    "review": (review_source, L.REVIEW_PROP, "all"),
}


def partner_source_records(spark: SparkSession, root: str) -> DataFrame:
    """Certified, live partner records as ``(ext_id, name)``."""
    return partner_source(spark, root)


def stored_partner_links(spark: SparkSession, root: str) -> DataFrame:
    """Existing links from stored entities to partner records."""
    return L.stored_links(_entities(spark, root), L.PARTNER_PROP)


def entity_name_index(spark: SparkSession, root: str) -> DataFrame:
    """Every current, former and alias name of stored entities, with ranking attributes."""
    return L.name_index(_entities(spark, root))


def refresh_partner_links(spark: SparkSession, root: str) -> DataFrame:
    """Existing partner links with the partner table's current name."""
    ents = _entities(spark, root)
    return L.refresh_links(L.stored_links(ents, L.PARTNER_PROP), partner_source(spark, root))


def unlinked_partner_records(spark: SparkSession, root: str) -> DataFrame:
    """Partner records not yet linked to any entity."""
    ents = _entities(spark, root)
    return L.unlinked_records(partner_source(spark, root), L.stored_links(ents, L.PARTNER_PROP))


def partner_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Unlinked partner records paired with every same-name index row."""
    view = L.link_view(_entities(spark, root), [L.PARTNER_PROP])
    unlinked = L.unlinked_records(partner_source(spark, root), L.stored_links(view, L.PARTNER_PROP))
    return L.name_candidates(unlinked, L.name_index(view))


def best_partner_match(spark: SparkSession, root: str) -> DataFrame:
    """One entity per unlinked partner record, by the fixed candidate order."""
    view = L.link_view(_entities(spark, root), [L.PARTNER_PROP])
    unlinked = L.unlinked_records(partner_source(spark, root), L.stored_links(view, L.PARTNER_PROP))
    return L.best_match(unlinked, L.name_index(view))


def entity_partner_link_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, its still-valid partner links with current names."""
    return L.link_sets(refresh_partner_links(spark, root))


def reconcile_partner_links(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per entity with stored partner links: the stored set or its refreshed replacement."""
    view = L.link_view(_entities(spark, root), [L.PARTNER_PROP])
    fresh = L.link_sets(L.refresh_links(L.stored_links(view, L.PARTNER_PROP), partner_source(spark, root)))
    return L.reconcile(L.stored_link_sets(view, L.PARTNER_PROP), fresh, as_of)


def map_source_ids(spark: SparkSession, root: str, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    scan, prop, resolve = SOURCES[source]
    return L.map_ids(_entities(spark, root), scan(spark, root), prop, as_of, resolve)


def map_partner_ids(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Incremental partner linking: stock, added and changed link sets."""
    return map_source_ids(spark, root, "partner", as_of)


def map_crm_ids(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Incremental CRM linking under ``P00000094``."""
    return map_source_ids(spark, root, "crm", as_of)


def map_review_ids(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Review-site linking under ``P00000014``: every same-name entity is linked."""
    return map_source_ids(spark, root, "review", as_of)


def run_map_ids(
    spark: SparkSession, store: DataFrame, source_df: DataFrame, source: str, out_root: str, as_of: str
) -> DataFrame:
    """The mapping job: writes stock, additions and changes as ``key<TAB>json`` lines.

    The result is computed once into the work folder and the three outputs are written
    from that copy, so the store is decoded once and a lost executor does not force the
    whole plan to be recomputed for each output.
    """
    _, prop, resolve = SOURCES[source]
    result = L.map_ids(entity_docs(store), source_df, prop, as_of, resolve)
    staged = fresh_dir(spark, f"map-{source}")
    result.write.parquet(staged)
    result = spark.read.parquet(staged)
    for kind in ("stock", "added"):
        part = result.where(F.col("kind") == kind)
        body = F.to_json(F.struct(F.struct(F.col("links").alias("@value"),
                                            F.col("update_time").cast("string").alias("@updateTime")).alias(prop)))
        write_keyed_lines(part.select(F.concat_ws("\t", "kg_id", body).alias("line")), f"{out_root}/{kind}")
    changed = result.where(F.col("kind") == "changed")
    write_keyed_lines(L.link_envelopes(changed, prop, as_of), f"{out_root}/changed")
    return result


def apply_link_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The next store version with the day's changed partner links upserted."""
    store = read_table(spark, root, "kg_store")
    changed = map_partner_ids(spark, root, as_of).where(F.col("kind") == "changed")
    new_store = L.apply_link_changes(store, changed, L.PARTNER_PROP, as_of)
    return L.link_property(new_store, L.PARTNER_PROP)


def next_store_version(spark: SparkSession, store: DataFrame, source_df: DataFrame, source: str, as_of: str) -> DataFrame:
    """The store with the day's changes of one source applied, as ``(key, doc)``."""
    _, prop, resolve = SOURCES[source]
    changed = L.map_ids(entity_docs(store), source_df, prop, as_of, resolve).where(F.col("kind") == "changed")
    return L.apply_link_changes(store, changed, prop, as_of)


def run_next_store(spark: SparkSession, root: str, source: str, as_of: str, out: str, lines: str | None = None) -> None:
    """Writes the next store version as ``key<TAB>json`` lines to a folder of its own."""
    changed = next_store_version(spark, read_store(spark, root, lines), SOURCES[source][0](spark, root), source, as_of)
    write_keyed_lines(changed.select(F.concat_ws("\t", "key", "doc").alias("line")), out)


def run_link_store(spark: SparkSession, store: DataFrame, root: str, as_of: str, out: str) -> DataFrame:
    """Links all three external tables to ``store`` by cleaned name and writes its next version.

    The store is decoded once for all sources, and its documents are joined once with the
    changed link sets of all three properties.  Returns the added links.
    """
    view = stage(L.link_view(entity_docs(store), [prop for _, prop, _ in SOURCES.values()]), "link-view")
    mapped = None
    for scan, prop, resolve in SOURCES.values():
        named = scan(spark, root).withColumn("name", clean_company_name(F.col("name"))).where("name <> ''")
        part = L.map_ids(view, named, prop, as_of, resolve).where("kind <> 'stock'").withColumn("prop", F.lit(prop))
        mapped = part if mapped is None else mapped.unionByName(part)
    mapped = stage(mapped, "link-store")
    next_store = L.upsert_link_sets(store, mapped.where("kind = 'changed'"), as_of)
    write_keyed_lines(next_store.select(F.concat_ws("\t", "key", "doc").alias("line")), out)
    added = mapped.where("kind = 'added'").select("prop", "kg_id", F.explode("links").alias("link"))
    return added.select("prop", F.col("link.id").alias("ext_id"), "kg_id", F.col("link.name").alias("name"))


def link_cleaned_store(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleans the store, then links the partner, CRM and review tables to it by cleaned name."""
    out = fresh_dir(spark, "link-cleaned")
    run_clean_store(spark, root, f"{out}/clean")
    return run_link_store(spark, read_keyed_lines(spark, f"{out}/clean"), root, as_of, f"{out}/next")


def link_coverage_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: records linked, matchable by name, unmatched, and entities holding links."""
    props = [prop for _, prop, _ in SOURCES.values()]
    view = stage(L.link_view(_entities(spark, root), props), "coverage-view")
    index_names = L.name_index(view).select("name").distinct()
    out = None
    for name, (scan, prop, _) in SOURCES.items():
        src = scan(spark, root)
        links = L.stored_links(view, prop)
        linked_ids = links.select("ext_id").distinct()
        flagged = (
            src.join(linked_ids.withColumn("_linked", F.lit(True)), "ext_id", "left")
            .join(index_names.withColumn("_named", F.lit(True)), "name", "left")
        )
        linked = F.coalesce(F.col("_linked"), F.lit(False))
        named = F.coalesce(F.col("_named"), F.lit(False)) & (F.col("name") != L.BLANK_NAME)
        counts = flagged.agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(linked, 1)).alias("linked"),
            F.count(F.when(~linked & named, 1)).alias("matchable"),
            F.count(F.when(~linked & ~named, 1)).alias("unmatched"),
        )
        entities = links.agg(F.countDistinct("kg_id").alias("entities"))
        row = counts.withColumn("source", F.lit(name)).join(entities.withColumn("source", F.lit(name)), "source")
        row = row.select("source", "records", "linked", "matchable", "unmatched", "entities")
        out = row if out is None else out.unionByName(row)
    return out


def most_shared_company_names(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The current names shared by the most entities (a top-k report)."""
    index = L.name_index(_entities(spark, root)).where(F.col("score") == 1)
    counts = index.groupBy("name").agg(F.countDistinct("kg_id").alias("entities"))
    ranked = counts.orderBy(F.col("entities").desc(), F.col("name").asc()).limit(top)
    return ranked.select(
        "name", "entities", F.row_number().over(Window.orderBy(F.col("entities").desc(), F.col("name").asc())).alias("rank")
    )


# DuckDB reference for partner_source_records: the certified, live scan.
PARTNER_SOURCE_RECORDS_SQL = """
SELECT CAST(id AS VARCHAR) AS ext_id, COALESCE(name, 'NONE') AS name
FROM partner_companies
WHERE certification = 1 AND status <> 2 AND COALESCE(name, 'NONE') <> ''
"""

# DuckDB reference for stored_partner_links.
STORED_PARTNER_LINKS_SQL = """
WITH docs AS (
  SELECT json_extract_string(doc, '$."@kg_id"') AS kg_id, doc FROM kg_store
  WHERE coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$."@kg_id"') = 'VARCHAR'
), items AS (
  SELECT kg_id, unnest(json_extract(doc, '$.P00000093."@value"[*]')) AS item FROM docs
  WHERE json_type(doc, '$.P00000093."@value"') = 'ARRAY'
)
SELECT DISTINCT CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') ELSE json_extract(item, '$.id')::VARCHAR END AS ext_id, kg_id
FROM items WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.id') IS NOT NULL AND json_type(item, '$.id') <> 'NULL'
"""
