"""Entities connected through shared external ids: likely duplicates in the store.

Two entities are connected when they hold the same ``(property, ext_id)`` link.  The
graph is kept bipartite (entity to link group) instead of emitting every pair of a group,
so a link shared by a third of all entities costs one row per entity, not a quadratic
number of pairs.  Components are found by min-label propagation: each round a group
takes the smallest label of its entities and each entity the smallest label of its
groups, until no label changes.  Each round's labels are written to the shared work
folder, which cuts the lineage and lets a lost executor cost only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.operators import linking as L
from entitykit.operators.documents import entity_docs
from entitykit.plans.linking import review_source
from entitykit.session import stage
from entitykit.sources.tables import read_documents

LINK_PROPS = [L.PARTNER_PROP, L.CRM_PROP, L.REVIEW_PROP]


def connected_components(memberships: DataFrame) -> DataFrame:
    """``(member, label)`` where ``label`` is the smallest member of its component.

    ``memberships`` holds ``(group, member)`` rows; members sharing a group are connected.
    Each round a group takes the smallest label of its members and each member the
    smallest label of its groups; then every member jumps to its label's label.  Labels
    only ever name members of the same component, so the jump is safe, and it halves the
    distance to the component's smallest member each round: a chain of n entities
    settles in about log2(n) rounds instead of n.
    """
    pairs = stage(memberships.select("group", "member").distinct(), "cluster-pairs")
    labels = pairs.select("member").distinct().withColumn("label", F.col("member"))
    while True:
        group_label = pairs.join(labels, "member").groupBy("group").agg(F.min("label").alias("glabel"))
        proposed = pairs.join(group_label, "group").groupBy("member").agg(F.min("glabel").alias("proposed"))
        moved = labels.join(proposed, "member").select(
            "member", F.least("label", "proposed").alias("label"), (F.col("proposed") < F.col("label")).alias("_moved")
        )
        hop = moved.select(F.col("member").alias("label"), F.col("label").alias("_via"))
        jumped = moved.join(hop, "label", "left").select(
            "member", F.least("label", F.coalesce("_via", "label")).alias("label"),
            (F.col("_moved") | F.coalesce(F.col("_via") < F.col("label"), F.lit(False))).alias("_moved"),
        )
        updated = stage(jumped, "cluster-labels")
        if updated.where("_moved").limit(1).count() == 0:
            return updated.select("member", "label")
        labels = updated.select("member", "label")


def link_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(group, member)``: stored links of the three properties plus the review additions.

    Review records are added to every entity of their name, so those of one name connect
    the same entities: the name is their group, whatever their number.  The store is decoded once into its link view, written to the work folder, and
    every link property and the review name matching read that view.
    """
    view = stage(L.link_view(entity_docs(read_documents(spark, root, "kg_store")), LINK_PROPS), "cluster-view")
    stored = None
    for prop in LINK_PROPS:
        part = L.stored_links(view, prop).select(
            F.concat_ws(":", F.lit(prop), F.col("ext_id")).alias("group"), F.col("kg_id").alias("member")
        )
        stored = part if stored is None else stored.unionByName(part)
    links = L.stored_links(view, L.REVIEW_PROP)
    added = L.unlinked_records(review_source(spark, root), links).where(F.col("name") != L.BLANK_NAME)
    extra = L.name_index(view).join(added.select("name"), "name", "left_semi").select(
        F.concat_ws(":", F.lit("name"), F.col("name")).alias("group"), F.col("kg_id").alias("member")
    )
    return stored.unionByName(extra)


def shared_groups(memberships: DataFrame) -> DataFrame:
    """The memberships of groups with two members or more; the others connect nothing."""
    shared = memberships.groupBy("group").agg(F.min("member").alias("_first"), F.max("member").alias("_last"))
    return memberships.join(shared.where("_first < _last"), "group", "left_semi")


def shared_link_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Entities in components of two or more, with the component's smallest id and size."""
    comps = connected_components(shared_groups(stage(link_groups(spark, root), "cluster-links")))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        comps.join(sizes.where(F.col("size") >= 2), "label")
        .select(F.col("member").alias("kg_id"), F.col("label").alias("cluster"), F.col("size").cast("bigint"))
    )
