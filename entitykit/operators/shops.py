"""Shop records: shop entities linked to their owning company.

A shop row is ``(kgid, doc)``; the doc's ``P00000109.@value`` lists shop records and the
first one is the shop.  Its id is the ``mtId`` parameter of the certificate URL.

Shop ownership is heavily skewed (one chain can own a tenth of all rows), so every join
here is on the company key with the company side reduced to one narrow row per key
first; adaptive execution splits the hot key's partition (skew join) instead of
sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitykit.functions import json as J

SHOP_PREFIX = "Meituan:"
SHOP_TYPE = ["organization", "shop"]
SHOP_ID = r"mtId=([^&]*)"


def first_record(v: Column) -> Column:
    return J.get(v, "P00000109", "@value", 0)


def shop_id(rec: Column) -> Column:
    """The text after the first ``mtId=`` of the certificate URL, up to ``&``; NULL if empty."""
    url = J.text(J.get(rec, "P00000106"))
    sid = F.regexp_extract(url, SHOP_ID, 1)
    return F.when(url.contains("mtId=") & (sid != ""), sid)


def shop_rows(shop_lines: DataFrame) -> DataFrame:
    """Shop rows whose first record has an id: ``kgid, doc, rec, shop_id``."""
    parsed = shop_lines.select("kgid", "doc", F.explode(J.objects("doc")).alias("v"))
    staged = parsed.select("kgid", "doc", first_record(F.col("v")).alias("rec"))
    return staged.select("kgid", "doc", "rec", shop_id(F.col("rec")).alias("shop_id")).where(F.col("shop_id").isNotNull())


def company_names(store: DataFrame) -> DataFrame:
    """Distinct ``(key, name)`` of stored companies with a string current name."""
    return (
        store.select("key", F.explode(J.objects("doc")).alias("v"))
        .select("key", J.text(J.get(F.col("v"), "P00000001", "@value")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def store_keys(store: DataFrame) -> DataFrame:
    return store.select(F.col("key")).distinct()


def shop_entities(shop_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Shop entities with their company id and name (NULL when the company is unknown).

    A company with several names gives a row per name.  Repeated shop rows give repeated
    output rows, which the caller's final de-duplication removes; shuffling whole shop
    documents to de-duplicate them first is not needed.
    """
    shops = shop_rows(shop_lines)
    named = shops.select(
        "kgid",
        F.concat(F.lit(SHOP_PREFIX), F.col("shop_id")).alias("local_id"),
        J.text(J.get(F.col("rec"), "P00000001")).alias("name"),
        J.compact(F.col("rec")).alias("_rec"),
    )
    companies = company_names(store).select(F.col("key").alias("kgid"), F.col("name").alias("company_name"))
    joined = named.join(companies, "kgid", "left")
    return joined.select(
        "local_id",
        "name",
        F.when(F.col("company_name").isNotNull(), F.col("kgid")).alias("company_id"),
        "company_name",
        "_rec",
    )


def shop_documents(entities: DataFrame) -> DataFrame:
    """``local_id<TAB>json`` shop documents.

    A document carries ``@local_id``, ``@type``, ``P00000118`` (the name) and
    ``P00000119`` (``[{id, name}]`` of its company, or ``[]``), plus the record's other
    fields; the record's name, ``@updateTime`` and ``@source`` are not carried over.
    """
    own = ["@local_id", "@type", "P00000118", "P00000119"]
    dropped = ["P00000001", "@updateTime", "@source", *own]
    link = F.when(
        F.col("company_id").isNotNull(),
        F.array(F.struct(F.col("company_id").alias("id"), F.col("company_name").alias("name"))),
    ).otherwise(F.array().cast("array<struct<id:string,name:string>>"))
    head = F.struct(
        F.col("local_id").alias("@local_id"),
        F.array(*[F.lit(t) for t in SHOP_TYPE]).alias("@type"),
        F.col("name").alias("P00000118"),
        link.alias("P00000119"),
    )
    head_map = J.as_object(F.parse_json(F.to_json(head)))
    rest = F.map_filter(J.as_object(F.parse_json(F.col("_rec"))), lambda k, _: ~k.isin(*dropped))
    doc = F.to_json(F.map_concat(head_map, F.coalesce(rest, F.create_map().cast("map<string,variant>"))))
    return entities.select(
        (F.col("company_id").isNotNull()).alias("known"), F.concat_ws("\t", F.col("local_id"), doc).alias("line")
    )


def matched_rows(shop_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct shop rows paired with every stored document of their company (exact key match).

    Repeats go on both sides before the join, so that no pair has to be moved after it.
    """
    companies = store.select(F.col("key").alias("kgid"), F.col("doc").alias("company_doc")).distinct()
    return shop_lines.select("kgid", "doc").distinct().join(companies, "kgid").select("kgid", "doc", "company_doc")


def orphan_rows(shop_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct shop rows whose company key is not in the store."""
    keys = store_keys(store).select(F.col("key").alias("kgid"))
    return shop_lines.join(keys, "kgid", "left_anti").distinct()


def missing_keys(shop_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct company keys referenced by shops but absent from the store."""
    keys = store_keys(store).select(F.col("key").alias("kgid"))
    return shop_lines.select("kgid").distinct().join(keys, "kgid", "left_anti")


def counts_per_company(shop_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per company key: shop rows (repeats included), distinct shops, and whether it is known."""
    v = J.parse("doc")
    ids = shop_lines.select("kgid", shop_id(first_record(v)).alias("shop_id"))
    counts = ids.groupBy("kgid").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("shop_id").alias("shops")
    )
    keys = store_keys(store).select(F.col("key").alias("kgid"), F.lit(True).alias("_known"))
    return counts.join(keys, "kgid", "left").select(
        "kgid", "rows", F.col("shops").cast("bigint").alias("shops"), F.coalesce("_known", F.lit(False)).alias("known")
    )
