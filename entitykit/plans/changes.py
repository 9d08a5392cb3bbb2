"""Jobs that compare document versions: the change log, and the repair of failing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.operators.admission import AdmissionRules, violations
from entitykit.operators.changes import change_log
from entitykit.operators.cleaning import CleaningRules, clean_entity
from entitykit.plans.admission import admission_rules
from entitykit.plans.entities import clean_store, cleaning_rules
from entitykit.session import fresh_dir, stage
from entitykit.sources.sinks import write_keyed_lines
from entitykit.sources.tables import read_documents

LOCATION = ["code", "prop", "path", "value"]


def company_versions(store: DataFrame, refresh: DataFrame, rules: CleaningRules, admission: AdmissionRules) -> DataFrame:
    """``(key, ds, hour, doc)``: the cleaned versions of every refreshed key.

    The stored document comes first, without ``ds`` and ``hour``, then the refreshed ones that
    pass admission.  Of several documents of one hour, or in the store, the greatest text is
    taken.  Documents that are no JSON objects are left out, and so are stored keys that were
    never refreshed, since nothing changed there.
    """
    v = J.parse("doc")
    landed = stage(
        refresh.where(J.is_object(v)).select("ds", "hour", "key", F.col("doc").alias("raw"), clean_entity(v, rules).alias("doc"))
        .withColumn("digest", F.sha2("doc", 256)),
        "change-refreshed",
    )
    ids = ["ds", "hour", "key", "digest"]
    failing = violations(landed, admission, id_cols=ids).select(ids).distinct()
    admitted = landed.join(failing, ids, "left_anti").groupBy("key", "ds", "hour").agg(F.max_by("doc", "raw").alias("doc"))
    stored = (
        store.join(refresh.select("key").distinct(), "key", "left_semi").where(J.is_object(v))
        .groupBy("key").agg(F.max("doc").alias("doc"))
    )
    first = clean_store(stored, rules).select(
        "key", F.lit(None).cast("string").alias("ds"), F.lit(None).cast("string").alias("hour"), "doc"
    )
    return first.unionByName(admitted)


def company_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every item that a refresh added to a company's current values or removed from them."""
    versions = company_versions(
        read_documents(spark, root, "kg_store"), read_documents(spark, root, "kg_refresh"),
        cleaning_rules(spark, root), admission_rules(spark, root),
    )
    # read twice: for the order of the versions and for their items
    return change_log(stage(versions, "company-versions"))


def repaired_documents(store: DataFrame, rules: CleaningRules, admission: AdmissionRules) -> tuple[DataFrame, DataFrame]:
    """``(documents, report)`` of the stored documents that fail admission.

    ``documents (key, digest, doc, codes)`` holds each of them once, cleaned; ``digest`` is that of
    the stored text and ``codes`` lists the violations that are left, null if there are none.
    ``report (key, code, before, after)`` counts the distinct violations of a key.
    """
    ids = ["key", "digest"]
    known = store.select("key", "doc", F.sha2("doc", 256).alias("digest"))
    before = stage(violations(known, admission, id_cols=ids), "repair-before")
    failing = known.join(before.select(ids).distinct(), ids, "left_semi").dropDuplicates(ids)
    v = J.parse("doc")
    cleaned = stage(
        failing.select(*ids, F.when(J.is_object(v), clean_entity(v, rules)).otherwise(F.col("doc")).alias("doc")), "repair-cleaned"
    )
    after = stage(violations(cleaned, admission, id_cols=ids), "repair-after")
    codes = after.groupBy(ids).agg(F.array_sort(F.collect_set("code")).alias("codes"))
    found = before.select("key", *LOCATION, F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        after.select("key", *LOCATION, F.lit(0).alias("before"), F.lit(1).alias("after"))
    )
    places = found.groupBy("key", *LOCATION).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    report = places.groupBy("key", "code").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return cleaned.join(codes, ids, "left"), report


def run_repair_documents(spark: SparkSession, store: DataFrame, root: str, out: str, held_out: str) -> DataFrame:
    """Writes the next store version as ``key<TAB>json`` lines, with mended documents in place.

    Documents without a violation keep their text.  Those that still fail after cleaning go to
    ``held_out`` with their violation codes.  Returns the report per key and code.
    """
    documents, report = repaired_documents(store, cleaning_rules(spark, root), admission_rules(spark, root))
    documents = stage(documents, "repair-documents")
    documents.where("codes is not null").select("key", "doc", "codes").write.parquet(held_out)
    mended = documents.select("key", "digest", F.col("doc").alias("mended"), F.col("codes").isNotNull().alias("fails"))
    following = store.withColumn("digest", F.sha2("doc", 256)).join(mended, ["key", "digest"], "left").where("not coalesce(fails, false)")
    write_keyed_lines(following.select(F.concat_ws("\t", "key", F.coalesce("mended", "doc")).alias("line")), out)
    return report


def repair_failing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which violations of stored documents cleaning mends, leaves or causes."""
    out = fresh_dir(spark, "repair-documents")
    return run_repair_documents(spark, read_documents(spark, root, "kg_store"), root, f"{out}/store", f"{out}/held")
