"""ID mapping: which stored entity each record of an external company table belongs to.

The plan per source and link property (``P00000093`` partner, ``P00000094`` CRM,
``P00000014`` review site)::

    source  = source_records(table)                links = stored_links(entities)
    found   = matched_links(entities, source): refreshed links, and new ones by name
    mapped  = one row of link sets per entity, from its stored and its found links

Joins are equi-joins on one key.  Whole documents never enter a shuffle: the store is
decoded into three narrow tables (links, stored link sets, the name index) first.  For
``resolve='best'`` the name index is reduced to its best row per name before the name
join, so a name shared by many entities cannot multiply the join's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.functions import values as V
from entitykit.session import stage

LINK_SOURCE = "cmpt-IDMapping"
LINK_TYPE = "organization"
ACTIVE_STATUS = "存续"
BLANK_NAME = "NONE"
LINK_TYPE_DDL = "array<struct<id:string,name:string>>"

# link properties of the three external sources
PARTNER_PROP = "P00000093"
CRM_PROP = "P00000094"
REVIEW_PROP = "P00000014"


def source_records(table: DataFrame, id_col: str = "id", name_col: str = "name", where: Column | None = None) -> DataFrame:
    """``(ext_id, name)`` of an external table: ids as decimal text, a null name as ``NONE``,
    rows named ``""`` dropped; names are otherwise kept exactly."""
    df = table.where(where) if where is not None else table
    return df.select(
        F.col(id_col).cast("string").alias("ext_id"),
        F.coalesce(F.col(name_col), F.lit(BLANK_NAME)).alias("name"),
    ).where(F.col("name") != "")


def partner_filter() -> Column:
    """Certified, live partner records; a NULL test fails the row, so nulls fail both.

    Kept as plain comparisons so the scan receives them as pushed filters.
    """
    return (F.col("certification") == 1) & (F.col("status") != 2)


def _link_items(v: Column, prop: str) -> Column:
    return F.coalesce(J.as_list(J.get(v, prop, "@value")), F.array().cast("array<variant>"))


def _name_rows(v: Column) -> Column:
    """Current and former names from ``P00000001``'s history, plus the aliases of ``P00000100``."""
    hist = F.coalesce(J.as_list(J.get(v, "P00000001", "@history")), F.array().cast("array<variant>"))
    aliases = F.coalesce(J.as_list(J.get(v, "P00000100", "@value")), F.array().cast("array<variant>"))
    from_history = F.transform(
        hist,
        lambda e: F.struct(
            J.text(J.get(e, "@value")).alias("name"),
            F.when(J.text(J.get(e, "@endTime")) == "unknown", F.lit(1)).otherwise(F.lit(2)).alias("score"),
            J.text(J.get(e, "@endTime")).alias("end_time"),
        ),
    )
    from_aliases = F.transform(
        aliases,
        lambda a: F.struct(J.text(a).alias("name"), F.lit(2).alias("score"), F.lit(None).cast("string").alias("end_time")),
    )
    return F.filter(F.concat(from_history, from_aliases), lambda x: x["name"].isNotNull())


def link_view(entities: DataFrame, props: list[str]) -> DataFrame:
    """One narrow row per entity document with everything ID mapping reads from it.

    Columns: ``kg_id``, per link property ``links_<prop>`` (its ``{id, name}`` items) and
    ``date_<prop>`` (its update date), ``names`` (name rows) and the ranking attributes
    ``status``, ``founded``, ``credit_code``.  Decoding the store once into this view lets
    every later step read a few small columns instead of parsing documents again.
    """
    v = F.col("v")
    cols = [F.col("kg_id")]
    for prop in props:
        items = F.transform(
            F.filter(_link_items(v, prop), lambda e: J.is_object(e)),
            lambda e: F.struct(J.scalar_text(J.get(e, "id")).alias("id"), J.scalar_text(J.get(e, "name")).alias("name")),
        )
        cols.append(items.alias(f"links_{prop}"))
        cols.append(V.iso_date(J.text(J.get(v, prop, "@updateTime"))).alias(f"date_{prop}"))
    cols += [
        _name_rows(v).alias("names"),
        J.text(J.get(v, "P00000011", "@value")).alias("status"),
        J.text(J.get(v, "P00000006", "@value")).alias("founded"),
        J.text(J.get(v, "P00000002", "@value")).alias("credit_code"),
    ]
    return entities.select(*cols)


def _view(entities: DataFrame, prop: str) -> DataFrame:
    return entities if f"links_{prop}" in entities.columns else link_view(entities, [prop])


def stored_links(entities: DataFrame, prop: str) -> DataFrame:
    """Existing ``(ext_id, kg_id)`` pairs: every item of the link property that has an id.

    ``entities`` is the parsed store or its ``link_view``.
    """
    view = _view(entities, prop)
    return (
        view.select("kg_id", F.explode(f"links_{prop}").alias("item"))
        .select(F.col("item.id").alias("ext_id"), "kg_id")
        .where(F.col("ext_id").isNotNull())
        .distinct()
    )


def stored_link_sets(entities: DataFrame, prop: str) -> DataFrame:
    """Each entity's stored link set and its latest update date, over all its documents."""
    view = _view(entities, prop)
    items = view.select("kg_id", F.col(f"date_{prop}").alias("stored_date"), F.explode_outer(f"links_{prop}").alias("link"))
    return items.groupBy("kg_id").agg(
        F.array_sort(F.collect_set("link")).alias("stored"), F.max("stored_date").alias("stored_date")
    )


def name_index(entities: DataFrame) -> DataFrame:
    """Every current, former and alias name with the attributes candidates are ranked on.

    Names come from the string values of ``P00000001``'s history (score 1 when the entry
    is still open, else 2) and from the alias list ``P00000100`` (score 2, no end); the
    current value itself is not used.
    """
    view = entities if "names" in entities.columns else link_view(entities, [])
    return (
        view.select("kg_id", "status", "founded", "credit_code", F.inline("names"))
        .select("name", "kg_id", "score", "end_time", "status", "founded", "credit_code")
        .distinct()
    )


def refresh_links(links: DataFrame, source: DataFrame) -> DataFrame:
    """Existing links whose record is still in the source, with its current name."""
    return links.join(source, "ext_id", "inner").select("ext_id", "kg_id", "name")


def unlinked_records(source: DataFrame, links: DataFrame) -> DataFrame:
    """Source records that no entity links to yet."""
    return source.join(links.select("ext_id").distinct(), "ext_id", "left_anti")


def name_candidates(unlinked: DataFrame, index: DataFrame) -> DataFrame:
    """Each unlinked record paired with every index row of exactly the same name.

    Records named ``NONE`` match nothing.
    """
    return unlinked.where(F.col("name") != BLANK_NAME).join(index, "name", "inner").select(
        "ext_id", "name", "kg_id", "score", "end_time", "status", "founded", "credit_code"
    )


def candidate_order() -> list[Column]:
    """The total order of candidates: best first.

    Active status first; a current name before a former one; a later end date, then none;
    a later founding date, then none; an 18-character credit code first; then the
    smaller entity id.  Dates count only when the whole text is a real ``yyyy-M-d`` date.
    """
    end = V.whole_date(F.col("end_time"))
    founded = V.whole_date(F.col("founded"))
    return [
        F.when(F.col("status") == ACTIVE_STATUS, 0).otherwise(1).asc(),
        F.col("score").asc(),
        end.desc_nulls_last(),
        founded.desc_nulls_last(),
        F.when(F.length("credit_code") == 18, 0).otherwise(1).asc(),
        F.col("kg_id").asc(),
    ]


def best_per_name(index: DataFrame) -> DataFrame:
    """The best index row of each name.

    The order uses only entity attributes, so the best candidate of every record with a
    name is that name's best row; reducing the index first keeps the name join one to one.
    Spark limits the top-1 window before its shuffle, so a hot name is cut down map-side.
    """
    w = Window.partitionBy("name").orderBy(*candidate_order())
    return index.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def best_match(unlinked: DataFrame, index: DataFrame) -> DataFrame:
    """One entity per unlinked record: its best same-name candidate."""
    best = best_per_name(index).select("name", "kg_id")
    return unlinked.where(F.col("name") != BLANK_NAME).join(best, "name", "inner").select("ext_id", "kg_id", "name")


def link_sets(pairs: DataFrame) -> DataFrame:
    """Per entity, its distinct ``{id, name}`` pairs sorted by id, then name."""
    return pairs.groupBy("kg_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("ext_id").alias("id"), F.col("name").alias("name")))).alias("links")
    )


def _replaces(fresh: Column, stored: Column) -> Column:
    """Whether a refreshed link set takes the place of the stored one: only when it adds a pair."""
    return F.coalesce(F.size(F.array_except(fresh, stored)) > 0, F.lit(False))


def reconcile(stored: DataFrame, fresh: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Replace an entity's stored set by its refreshed set only when that adds a pair.

    Otherwise the stored set stays, stale links included; an entity without refreshed
    pairs keeps its stored set.
    """
    day = F.lit(str(as_of)).cast("date")
    joined = stored.where(F.size("stored") > 0).join(fresh, "kg_id", "left")
    changed = _replaces(F.col("links"), F.col("stored"))
    return joined.select(
        "kg_id",
        F.when(changed, F.col("links")).otherwise(F.col("stored")).alias("links"),
        F.when(changed, day).otherwise(F.col("stored_date")).alias("update_time"),
        changed.alias("changed"),
    )


def matched_links(view: DataFrame, source: DataFrame, prop: str, resolve: str) -> DataFrame:
    """``(kg_id, kind, link)``: a ``fresh`` link for each linked record still in the source, and
    ``added`` ones for the others, by name.

    Every source record is looked up once among the links and once among the names.
    """
    index = name_index(view)
    names = best_per_name(index) if resolve == "best" else index
    named = names.select(F.col("name").alias("known"), F.col("kg_id").alias("found")).distinct()
    linked = source.join(stored_links(view, prop), "ext_id", "left")
    is_linked = F.col("kg_id").isNotNull()
    # linked records match no name; their ids keep them from meeting in one task
    known = F.when(is_linked | (F.col("name") == BLANK_NAME), F.concat(F.lit("\0"), "ext_id")).otherwise(F.col("name"))
    return linked.withColumn("known", known).join(named, "known", "left").select(
        F.coalesce("kg_id", "found").alias("kg_id"), F.when(is_linked, "fresh").otherwise("added").alias("kind"),
        F.struct(F.col("ext_id").alias("id"), "name").alias("link"),
    ).where("kg_id is not null")


def map_ids(
    entities: DataFrame,
    source: DataFrame,
    prop: str,
    as_of: str | dt.date,
    resolve: str = "best",
    materialize: bool = True,
) -> DataFrame:
    """Incremental ID mapping: ``(kind, kg_id, links, update_time)`` for kinds stock, added
    and changed.  ``resolve='best'`` links each record to one entity; ``'all'`` links it to
    every same-name entity.

    The store is decoded once into its link view; with ``materialize`` the view is
    written to the shared work folder, so the five steps that read it neither parse the
    documents again nor depend on a long lineage when an executor is lost.  ``entities`` may
    be a link view already.
    """
    if resolve not in ("best", "all"):
        raise ValueError("resolve is 'best' or 'all'")
    day = F.lit(str(as_of)).cast("date")
    view = _view(entities, prop)
    if materialize and view is not entities:
        view = stage(view, "link-view")
    stored = view.select(
        "kg_id", F.lit("stored").alias("kind"), F.explode_outer(f"links_{prop}").alias("link"), F.col(f"date_{prop}").alias("date")
    )
    found = matched_links(view, source, prop, resolve).withColumn("date", F.lit(None).cast("date"))

    def links(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("link"))))

    sets = stored.unionByName(found).groupBy("kg_id").agg(
        links("stored").alias("stored"), links("fresh").alias("fresh"), links("added").alias("added"), F.max("date").alias("date")
    )
    has_stock = F.size("stored") > 0
    replaced = has_stock & _replaces(F.col("fresh"), F.col("stored"))
    sets = sets.select("kg_id", "stored", "added", "date", replaced.alias("replaced"), F.when(replaced, F.col("fresh")).otherwise(F.col("stored")).alias("stock"))
    is_changed = F.col("replaced") | _replaces(F.col("added"), F.col("stock"))

    def row(kind: str, when: Column, links: Column, date: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), links.alias("links"), date.alias("update_time")))

    rows = F.array(
        row("stock", has_stock, F.col("stock"), F.when(F.col("replaced"), day).otherwise(F.col("date"))),
        row("added", F.size("added") > 0, F.col("added"), day),
        row("changed", is_changed, F.array_sort(F.array_union("stock", "added")), day),
    )
    return sets.select("kg_id", F.explode(rows).alias("r")).where("r is not null").select("r.kind", "kg_id", "r.links", "r.update_time")


def link_envelopes(changed: DataFrame, prop: str, as_of: str | dt.date) -> DataFrame:
    """``kg_id<TAB>{prop: {@source, @updateTime, @kg_id, @type, @value}}`` lines."""
    env = F.struct(
        F.lit(LINK_SOURCE).alias("@source"),
        F.lit(str(as_of)).alias("@updateTime"),
        F.col("kg_id").alias("@kg_id"),
        F.lit(LINK_TYPE).alias("@type"),
        F.col("links").alias("@value"),
    )
    doc = F.to_json(F.struct(env.alias(prop)))
    return changed.select("kg_id", F.concat_ws("\t", F.col("kg_id"), doc).alias("line"))


def apply_link_changes(store: DataFrame, changed: DataFrame, prop: str, as_of: str | dt.date) -> DataFrame:
    """The next store version: changed entities get the new link property, nothing else."""
    return upsert_link_sets(store, changed.select("kg_id", F.lit(prop).alias("prop"), "links"), as_of)


def upsert_link_sets(store: DataFrame, changed: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The store with the link sets ``changed (kg_id, prop, links)`` of any properties.

    Rows of other entities, and rows that do not parse, keep their text exactly.  The
    changes are computed once and joined once.
    """
    v = J.parse("doc")
    keyed = store.select("key", "doc", F.when(J.is_object(v), J.text(J.get(v, "@kg_id"))).alias("_kg_id"))
    new_prop = F.struct(
        F.col("links").alias("@value"),
        F.lit(str(as_of)).alias("@updateTime"),
        F.lit(LINK_SOURCE).alias("@source"),
    )
    sets = changed.groupBy(F.col("kg_id").alias("_kg_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("prop", F.to_json(new_prop)))).alias("_links")
    )
    joined = keyed.join(stage(sets, "link-changes"), "_kg_id", "left")
    obj = J.as_object(J.parse("doc"))
    replaced = F.map_concat(
        F.map_filter(obj, lambda k, _: ~F.map_contains_key("_links", k)),
        F.transform_values("_links", lambda _, x: F.parse_json(x)),
    )
    return joined.select("key", F.when(F.col("_links").isNull(), F.col("doc")).otherwise(F.to_json(replaced)).alias("doc"))


def link_property(store: DataFrame, prop: str) -> DataFrame:
    """Per stored row: the link property's links (sorted) and update date, NULL if absent."""
    v = J.parse("doc")
    items = J.as_list(J.get(v, prop, "@value"))
    links = F.array_sort(
        F.transform(
            F.filter(items, lambda e: J.is_object(e)),
            lambda e: F.struct(J.scalar_text(J.get(e, "id")).alias("id"), J.scalar_text(J.get(e, "name")).alias("name")),
        )
    )
    ok = J.is_object(v)
    return store.select(
        "key",
        F.when(ok, links).alias("links"),
        F.when(ok, V.iso_date(J.text(J.get(v, prop, "@updateTime")))).alias("update_time"),
    )
