"""Periods between the successive crawls of a firm: who belonged to it, and what its properties were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.operators.crawl import LAWYER_LIST_PROP, OFFICER_LIST_PROP
from entitykit.operators.history import OPEN_END

# the list and the field that identifies its members: licence for lawyers, name for officers
MEMBER_IDS = {LAWYER_LIST_PROP: "P00000065", OFFICER_LIST_PROP: "P00000019"}
FIRM_TYPE = "lawfirm"
CRAWL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _identities(prop: str, field: str) -> Column:
    return F.transform(J.as_list(J.get(F.col("v"), prop)), lambda m: J.scalar_text(J.get(m, field)))


def crawled_members(docs: DataFrame) -> DataFrame:
    """``(kg_id, prop, time, member)`` of flat crawl documents, repeated lines once.

    A crawl whose members all lack an identity keeps one row with a null ``member``, since
    it still ends the memberships before it.
    """
    v = docs.select(J.parse("doc").alias("v"))
    crawled = J.text(J.get(F.col("v"), "@crawler_time"))
    lists = F.array(*[
        F.struct(F.lit(prop).alias("prop"), _identities(prop, field).alias("members")) for prop, field in MEMBER_IDS.items()
    ])
    rows = v.select(
        J.text(J.get(F.col("v"), "@kg_id")).alias("kg_id"),
        _time(crawled).alias("time"),
        F.inline(lists),
    ).where("kg_id is not null and time is not null and members is not null")
    member = F.when(F.col("member") != "NONE", F.col("member"))
    return rows.select("kg_id", "prop", "time", F.explode_outer("members").alias("member")).withColumn("member", member).distinct()


def _time(text: Column) -> Column:
    return F.when(text.rlike(CRAWL_TIME), text).try_cast("timestamp_ntz")


def value_periods(docs: DataFrame) -> DataFrame:
    """``(kg_id, prop, value, start, end)``: how the text properties of flat crawl documents changed.

    One row per unbroken run of crawls with one value; ``end`` is the first crawl with another,
    null for the current value.  Crawls without the property are skipped, and of several
    values at one time the greatest counts.
    """
    v = F.col("v")
    crawls = docs.select(J.parse("doc").alias("v")).select(
        J.text(J.get(v, "@kg_id")).alias("kg_id"), _time(J.text(J.get(v, "@crawler_time"))).alias("time"), "v"
    ).where("kg_id is not null and time is not null")
    values = crawls.select("kg_id", "time", F.explode(J.as_object(v)).alias("prop", "pv")).where(~F.col("prop").startswith("@"))
    told = values.select("kg_id", "prop", "time", J.text(F.col("pv")).alias("value")).where("value is not null")
    told = told.groupBy("kg_id", "prop", "time").agg(F.max("value").alias("value"))
    in_time = Window.partitionBy("kg_id", "prop").orderBy("time")
    starts = told.withColumn("before", F.lag("value").over(in_time)).where("before is null or before != value")
    return starts.select("kg_id", "prop", "value", F.col("time").alias("start"), F.lead("time").over(in_time).alias("end"))


def member_periods(docs: DataFrame) -> DataFrame:
    """One row per unbroken run of crawls that list a member.

    ``end`` is the first crawl without the member, null while they are still listed.  The
    order in which the documents landed does not matter.
    """
    seen = crawled_members(docs)
    firm = Window.partitionBy("kg_id", "prop").orderBy("time")
    crawls = seen.select("kg_id", "prop", "time").distinct().select(
        "kg_id", "prop", "time", F.row_number().over(firm).alias("nth"), F.lead("time").over(firm).alias("next")
    )
    of_member = Window.partitionBy("kg_id", "prop", "member").orderBy("nth")
    runs = seen.where("member is not null").join(crawls, ["kg_id", "prop", "time"]).withColumn(
        "run", F.col("nth") - F.row_number().over(of_member)
    )
    return runs.groupBy("kg_id", "prop", "member", "run").agg(
        F.min("time").alias("start"), F.max_by("next", "nth").alias("end"), F.count(F.lit(1)).alias("crawls")
    ).drop("run")


def lawyer_periods(docs: DataFrame) -> DataFrame:
    """The membership periods of lawyers, each with the latest ``record`` that a crawl gave in it."""
    periods = member_periods(docs).where(F.col("prop") == LAWYER_LIST_PROP).drop("crawls")
    v = F.col("v")
    told = docs.select(J.parse("doc").alias("v")).select(
        J.text(J.get(v, "@kg_id")).alias("kg_id"), _time(J.text(J.get(v, "@crawler_time"))).alias("time"),
        F.explode(J.as_list(J.get(v, LAWYER_LIST_PROP))).alias("m"),
    ).select("kg_id", "time", J.scalar_text(J.get(F.col("m"), MEMBER_IDS[LAWYER_LIST_PROP])).alias("member"), J.compact(F.col("m")).alias("record"))
    inside = (F.col("time") >= F.col("start")) & (F.col("end").isNull() | (F.col("time") < F.col("end")))
    return told.join(periods, ["kg_id", "member"]).where(inside).groupBy("kg_id", "prop", "member", "start", "end").agg(
        F.max(F.struct("time", "record")).getField("record").alias("record")
    )


def _bounds(start: Column, end: Column) -> list[Column]:
    return [
        F.date_format(start, "yyyy-MM-dd").alias("@startTime"),
        F.coalesce(F.date_format(end, "yyyy-MM-dd"), F.lit(OPEN_END)).alias("@endTime"),
        F.date_format(start, "yyyy-MM-dd").alias("@updateTime"),
    ]


def firm_documents(docs: DataFrame) -> DataFrame:
    """``(key, doc)``: one store document for each law firm of flat crawl documents.

    Every text property has its current value and its history, dated by the crawls that first
    told of a change; the lawyer list has its current members and all memberships.
    """
    def properties(periods: DataFrame, entry: Column, current: Column) -> DataFrame:
        """Periods as properties: ``entry`` is the JSON of a history entry, ``current`` that of an open one."""
        listed = periods.select(
            "kg_id", "prop", "start", entry.alias("entry"), F.when(F.col("end").isNull(), current).alias("current")
        ).groupBy("kg_id", "prop").agg(
            F.array_sort(F.collect_list(F.struct("start", "entry", "current"))).alias("p"), F.min("start").alias("first"),
            F.date_format(F.max("start"), "yyyy-MM-dd").alias("updated"),
        )
        return listed.select(
            "kg_id", "prop", "first", "updated", F.concat_ws(",", "p.entry").alias("history"), F.concat_ws(",", "p.current").alias("value")
        )

    bounds = _bounds(F.col("start"), F.col("end"))
    text = F.to_json(F.struct(F.col("value").alias("@value"), *bounds))
    plain = F.to_json(F.col("value").cast("variant"))
    member = F.to_json(F.map_concat(
        J.as_object(F.parse_json("record")), J.as_object(F.parse_json(F.to_json(F.struct(*bounds))))
    ))
    values = properties(value_periods(docs), text, plain)
    lawyers = properties(lawyer_periods(docs), member, F.col("record")).withColumn("value", F.concat(F.lit("["), "value", F.lit("]")))
    prop = F.concat(
        F.lit('{"@value":'), "value", F.lit(',"@history":['), "history", F.lit('],"@updateTime":"'), "updated", F.lit('"}')
    )
    firms = values.unionByName(lawyers).groupBy("kg_id").agg(
        F.map_from_entries(F.collect_list(F.struct("prop", F.parse_json(prop)))).alias("props"), F.min("first").alias("first")
    )
    head = F.create_map(
        F.lit("@kg_id"), F.col("kg_id").cast("variant"), F.lit("@type"), F.lit(FIRM_TYPE).cast("variant"),
        F.lit("@creatTime"), F.date_format("first", "yyyy-MM-dd").cast("variant"),
    )
    # printed from a Variant, so that keys are in order
    return firms.select(F.col("kg_id").alias("key"), F.to_json(F.to_variant_object(F.map_concat(head, "props"))).alias("doc"))
