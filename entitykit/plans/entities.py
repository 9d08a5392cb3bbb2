"""The store cleaning job: every versioned entity cleaned and its histories repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit import rules as R
from entitykit.functions import json as J
from entitykit.operators.admission import AdmissionRules, violations
from entitykit.operators.cleaning import CleaningRules, clean_entity
from entitykit.plans.admission import admission_rules
from entitykit.session import fresh_dir, spread, stage
from entitykit.sources.sinks import write_keyed_lines
from entitykit.sources.tables import read_documents, read_store, read_table


def cleaning_rules(spark: SparkSession, root: str) -> CleaningRules:
    kinds = read_table(spark, root, "prop_kinds")
    return CleaningRules(date_props=R.props_of_kind(kinds, "date"), money_props=R.props_of_kind(kinds, "money"))


def clean_store(store: DataFrame, rules: CleaningRules) -> DataFrame:
    """``(key, doc)`` with every document that parses as an object cleaned.

    Documents that do not parse are passed through unchanged, so nothing is lost.
    """
    v = F.col("v")
    return store.select("key", "doc", J.parse("doc").alias("v")).select(
        "key", F.when(J.is_object(v), clean_entity(v, rules)).otherwise(F.col("doc")).alias("doc")
    )


def clean_entity_store(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned store, one row per stored row."""
    return clean_store(read_documents(spark, root, "kg_store"), cleaning_rules(spark, root))


def vocabulary_in_use(store: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every category value of the store or the vocabulary, with the entities that hold it.

    Checked against an empty vocabulary, every value is a violation, so the values are
    those that admission looks at.
    """
    used = violations(store, AdmissionRules(checked_props=[]), checks=["vocabulary"], id_cols=["key"]).select(
        F.col("code").alias("prop"), "value", "key"
    )
    counts = used.groupBy("prop", "value").agg(F.countDistinct("key").alias("entities"))
    listed = vocab.select("prop", "value").distinct().withColumn("allowed", F.lit(True))
    return counts.join(listed, ["prop", "value"], "full_outer").select(
        "prop", "value", F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
        F.coalesce("allowed", F.lit(False)).alias("allowed"),
    )


def collect_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The category values in use across the cleaned store, and whether admission allows them."""
    return vocabulary_in_use(clean_entity_store(spark, root), read_table(spark, root, "prop_vocab"))


def screen_refreshed(refresh: DataFrame, rules: CleaningRules, admission: AdmissionRules) -> DataFrame:
    """``(ds, hour, key, doc, codes)``: refreshed documents cleaned, with their violation codes.

    ``codes`` is null for a document that passes every admission check.  Repeated rows
    become one.
    """
    columns = ["ds", "hour", "key"]
    v = J.parse("doc")
    cleaned = refresh.select(
        *columns, F.when(J.is_object(v), clean_entity(v, rules)).otherwise(F.col("doc")).alias("doc")
    ).withColumn("digest", F.sha2("doc", 256))
    # read twice below: once for the checks, once for the documents
    cleaned = stage(cleaned.dropDuplicates([*columns, "digest"]), "refresh-cleaned")
    found = violations(cleaned, admission, id_cols=[*columns, "digest"]).groupBy(*columns, "digest").agg(
        F.array_sort(F.collect_set("code")).alias("codes")
    )
    return cleaned.join(found, [*columns, "digest"], "left").drop("digest")


def load_documents(store: DataFrame, screened: DataFrame) -> DataFrame:
    """The next store version ``(key, doc, ds, hour)``.

    Per key the latest document without violations replaces all stored rows; of several in
    one hour the greatest text is taken.  Other rows stay as they are, without ``ds`` and ``hour``.
    """
    newest = screened.where("codes is null").groupBy("key").agg(F.max(F.struct("ds", "hour", "doc")).alias("new"))
    kept = store.join(newest.select("key"), "key", "left_anti")
    return newest.select("key", "new.doc", "new.ds", "new.hour").unionByName(
        kept.select("key", "doc", F.lit(None).cast("string").alias("ds"), F.lit(None).cast("string").alias("hour"))
    )


def run_load_refreshed(spark: SparkSession, store: DataFrame, root: str, out: str, held_out: str) -> DataFrame:
    """Writes the next store version as ``key<TAB>json`` lines, and held-back documents aside.

    ``root`` holds the refreshed documents and the rule tables.  Documents held back go to
    ``held_out`` with their violation codes.  Returns the rows of the new version.
    """
    screened = stage(
        screen_refreshed(read_documents(spark, root, "kg_refresh"), cleaning_rules(spark, root), admission_rules(spark, root)),
        "refresh-screened",
    )
    screened.where("codes is not null").write.parquet(held_out)
    loaded = stage(load_documents(store, screened), "next-store")
    write_keyed_lines(loaded.select(F.concat_ws("\t", "key", "doc").alias("line")), out)
    return loaded


def load_refreshed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The store with every refreshed document that passes admission."""
    out = fresh_dir(spark, "load-refreshed")
    return run_load_refreshed(spark, read_table(spark, root, "kg_store"), root, f"{out}/store", f"{out}/held")


def run_clean_store(spark: SparkSession, root: str, out_root: str, files: int | None = None, lines: str | None = None) -> None:
    """Writes the cleaned store as ``key<TAB>json`` lines; ``lines`` names a store in that form."""
    cleaned = clean_store(spread(read_store(spark, root, lines)), cleaning_rules(spark, root))
    write_keyed_lines(cleaned.select(F.concat_ws("\t", "key", "doc").alias("line")), out_root, files=files)
