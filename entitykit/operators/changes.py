"""What changed between successive versions of a document, item by item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.operators.documents import parsed, property_rows


def value_items(pv: Column) -> Column:
    """The distinct items of a property's ``@value`` as compact JSON, less their ``@updateTime``.

    A value that is no list is one item; an absent one gives none.
    """
    val = J.get(pv, "@value")
    items = F.coalesce(J.as_list(val), F.array(val))
    return F.when(val.isNotNull(), F.array_distinct(F.transform(items, lambda x: J.without_keys(x, ["@updateTime"]))))


def change_log(versions: DataFrame) -> DataFrame:
    """``(key, ds, hour, prop, change, item)`` for ``versions (key, ds, hour, doc)``.

    Versions of a key are ordered by ``ds`` and ``hour``, nulls first; each is compared with the
    one before it, so the first gives no rows.  ``change`` is ``added`` or ``removed``.  The
    order of a list does not matter.  Only items meet in a shuffle, never documents.
    """
    at = F.concat_ws(" ", "ds", "hour")
    of_key = Window.partitionBy("key").orderBy("at")
    numbered = versions.select("key", "ds", "hour", at.alias("at")).select(
        "key", "at", F.row_number().over(of_key).alias("nth"), F.struct("ds", "hour").alias("own"),
        F.lead(F.struct("ds", "hour")).over(of_key).alias("next"),
    )
    props = property_rows(parsed(versions.withColumn("at", at), keep=("key", "at")), keep=("key", "at"))
    items = props.select("key", "at", "prop", F.explode(value_items(F.col("pv"))).alias("item")).join(numbered, ["key", "at"])
    of_item = Window.partitionBy("key", "prop", "item").orderBy("nth")
    nth = F.col("nth")
    is_new = (nth > 1) & (F.coalesce(F.lag(nth).over(of_item), F.lit(0)) < nth - 1)
    is_last = F.col("next").isNotNull() & F.coalesce(F.lead(nth).over(of_item) > nth + 1, F.lit(True))
    found = items.select(
        "key", "prop", "item",
        F.when(is_new, F.struct(F.lit("added").alias("change"), F.col("own").alias("at"))).alias("gain"),
        F.when(is_last, F.struct(F.lit("removed").alias("change"), F.col("next").alias("at"))).alias("loss"),
    )
    return found.select("key", "prop", "item", F.explode(F.array("gain", "loss")).alias("c")).where("c is not null").select(
        "key", "c.at.ds", "c.at.hour", "prop", "c.change", "item"
    )
