"""Stored documents: parsing, de-duplication, line rendering and the per-property view.

The store is a table of ``(key, doc)`` JSON text.  These operators parse it once into a
Variant column and derive narrow tables from it (one row per property, per history entry
or per value), so that joins and aggregations never move whole documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitykit.functions import json as J


def parsed(df: DataFrame, doc_col: str = "doc", keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Rows whose document parses as a JSON object, with the parsed Variant as ``v``."""
    return df.select(*keep, F.explode(J.objects(doc_col)).alias("v"))


def entity_docs(store: DataFrame) -> DataFrame:
    """Documents that parse as objects with a text ``@kg_id``, as ``(kg_id, v)``."""
    docs = parsed(store)
    return docs.select(J.text(J.get(F.col("v"), "@kg_id")).alias("kg_id"), "v").where(F.col("kg_id").isNotNull())


def check_documents(store: DataFrame) -> DataFrame:
    """Per stored row: whether it parses as an object and whether its ``@kg_id`` is its key."""
    v = J.parse("doc")
    ok = J.is_object(v)
    kg_id = F.when(ok, J.text(J.get(v, "@kg_id")))
    return store.select(
        "key",
        ok.alias("ok"),
        kg_id.alias("kg_id"),
        F.coalesce(kg_id == F.col("key"), F.lit(False)).alias("matches"),
    )


def canonical_doc(doc: Column) -> Column:
    """Digest of the JSON value (keys in order) for documents that parse, of the text otherwise."""
    v = J.parse(doc)
    text = F.when(v.isNotNull(), F.concat(F.lit("j"), J.compact(v))).otherwise(F.concat(F.lit("t"), doc))
    return F.sha2(text, 256)


def distinct_documents(store: DataFrame) -> DataFrame:
    """One row per distinct ``(key, document)``; documents compare as JSON values.

    Two different documents under one key both stay.  Groups are keyed by a SHA-256
    digest of the canonical JSON, so only one copy of each document text is shuffled, and
    the aggregation is partial before the shuffle, so repeats collapse on the map side.
    """
    return (
        store.select("key", "doc", canonical_doc(F.col("doc")).alias("_canon"))
        .groupBy("key", "_canon")
        .agg(F.min("doc").alias("doc"))
        .select("key", "doc")
    )


def keyed_lines(store: DataFrame) -> DataFrame:
    """``key<TAB>compact JSON`` for every distinct row whose document parses as JSON."""
    v = J.parse("doc")
    return (
        store.distinct()
        .select("key", v.alias("v"))
        .where(F.col("v").isNotNull())
        .select("key", F.concat_ws("\t", F.col("key"), J.compact(F.col("v"))).alias("line"))
    )


def property_rows(docs: DataFrame, keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """One row per top-level entry of each parsed document: ``(..., prop, pv)``."""
    return docs.select(*keep, F.explode(J.as_object(F.col("v"))).alias("prop", "pv"))


def value_shape(pv: Column) -> Column:
    """Shape of a property's ``@value``: absent, null, string, number, strings, records, other."""
    val = J.get(pv, "@value")
    items = J.as_list(val)
    k = J.kind(val)
    return (
        F.when(~J.is_object(pv), F.lit("not_object"))
        .when(val.isNull(), F.lit("absent"))
        .when(k == "null", F.lit("null"))
        .when(k == "string", F.lit("string"))
        .when(k == "number", F.lit("number"))
        .when(items.isNotNull() & F.forall(items, lambda e: J.is_string(e)), F.lit("strings"))
        .when(items.isNotNull() & (F.size(items) > 0) & F.forall(items, lambda e: J.is_object(e)), F.lit("records"))
        .otherwise(F.lit("other"))
    )


def decode_properties(store: DataFrame) -> DataFrame:
    """Typed per-property view: value shape, history length and update time.

    Repeated store rows count once; they are recognised by a digest of the document text
    after the narrow rows are computed, so documents are never shuffled.
    """
    docs = parsed(store.withColumn("_doc_id", F.sha2("doc", 256)), keep=("key", "_doc_id"))
    props = property_rows(docs, keep=("key", "_doc_id")).where(~F.col("prop").startswith("@"))
    pv = F.col("pv")
    rows = props.select(
        "key",
        "_doc_id",
        "prop",
        value_shape(pv).alias("shape"),
        F.size(J.as_list(J.get(pv, "@history"))).alias("_n"),
        J.text(J.get(pv, "@updateTime")).alias("update_time"),
    ).select(
        "key",
        "_doc_id",
        "prop",
        "shape",
        F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("history"),
        "update_time",
    )
    return rows.distinct().drop("_doc_id")


# ------------------------------------------------------------------ value extraction


def top_text(v: Column, prop: str) -> Column:
    """The string ``@value`` of a top-level property, NULL otherwise."""
    return J.text(J.get(v, prop, "@value"))


def history_texts(v: Column, prop: str, field: str = "@value") -> Column:
    """Array of the string ``field`` of each history entry of ``prop`` (NULLs kept)."""
    return F.transform(
        F.coalesce(J.as_list(J.get(v, prop, "@history")), F.array().cast("array<variant>")),
        lambda e: J.text(J.get(e, field)),
    )


def record_field_texts(pv: Column, field: str, where: tuple[str, ...] = ("@value", "@history")) -> Column:
    """String ``field`` of every record in the list ``@value`` and of every history entry."""
    parts = [
        F.transform(
            F.coalesce(J.as_list(J.get(pv, w)), F.array().cast("array<variant>")),
            lambda r: J.text(J.get(r, field)),
        )
        for w in where
    ]
    return F.concat(*parts)


def distinct_values(values: DataFrame, col: str = "raw") -> DataFrame:
    """Distinct non-null values; partial aggregation collapses hot values before the shuffle."""
    return values.where(F.col(col).isNotNull()).select(col).distinct()
