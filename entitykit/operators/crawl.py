"""Crawled records: admission, field aliasing, member extraction and lawyer entities.

A crawled line is JSON, usually followed by tab-separated extra fields; only the first
tab field is the record.  Raw field names are renamed to properties through the alias
rules.  Document order matters when two fields map to one property, so the record is
read twice: once as a Variant (types, nulls) and once through ``from_json`` into
``map<string,variant>`` columns, which keep the fields in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.functions import text as T
from entitykit.functions import values as V

LAWYER_MODEL = "12348:basic_lawyer_info"
OFFICER_MODEL = "gsxt:major_person"
# the model whose records may lack a task id
TASK_ID_EXEMPT_MODEL = "hkgsxt:basic_enterprise_info"
LAWFIRM_MARK = "12348"
LAWYER_LIST_PROP = "P00000063"
OFFICER_LIST_PROP = "P00000015"
LAWYER_PREFIX = "Lawyer:"
LAWYER_TYPE = ["person", "lawyer"]

ORDERED_SCHEMA = (
    "struct<crawler_task_info: map<string,variant>, basic_lawyer_info: map<string,variant>, "
    "major_person: array<string>>"
)
LAWYER_LIST_SCHEMA = "struct<basic_lawyer_info: struct<lawyerList: array<string>>>"


def record_text(line: Column) -> Column:
    """The record: the line up to its first tab."""
    return F.substring_index(line, "\t", 1)


def admit(crawl: DataFrame) -> DataFrame:
    """Per crawled line: the reject reason, or the lifted header fields and entity type.

    A record is admitted when it is a JSON object holding an object ``crawler_task_info``
    and a top-level ``task_id`` (which one model may lack).  Keeps ``record`` and the
    parsed Variant ``v`` for later steps.
    """
    rec = record_text(F.col("line"))
    # exploded from a list of one, so that later filters do not parse the records again
    staged = crawl.select("*", rec.alias("record")).select("*", F.explode(F.array(J.parse("record"))).alias("v"))
    v = F.col("v")
    header = J.get(v, "crawler_task_info")
    model = J.text(J.get(header, "modelName"))
    has_task = J.get(v, "task_id").isNotNull()
    reject = (
        F.when(~J.is_object(v), F.lit("bad_json"))
        .when(~J.is_object(header), F.lit("no_header"))
        .when(~has_task & ~F.coalesce(model == TASK_ID_EXEMPT_MODEL, F.lit(False)), F.lit("no_task_id"))
    )
    ok = reject.isNull()
    return staged.select(
        "*",
        reject.alias("reject"),
        F.when(ok, J.text(J.get(header, "kg_id"))).alias("kg_id"),
        F.when(ok, J.text(J.get(header, "crawler_time"))).alias("crawler_time"),
        F.when(ok, J.text(J.get(header, "source"))).alias("source"),
        F.when(ok, model).alias("model"),
        F.when(ok, F.when(F.coalesce(model.contains(LAWFIRM_MARK), F.lit(False)), F.lit("lawfirm"))
               .otherwise(F.lit("registrationCompany"))).alias("entity_type"),
        F.when(ok, J.text(J.get(v, "task_id"))).alias("task_id"),
    )


def outcome(reject: Column) -> Column:
    return F.coalesce(reject, F.lit("admitted"))


def _alias_lookup(aliases: dict[str, str]) -> Column:
    if not aliases:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def map_fields(entries: Column, aliases: dict[str, str], keep: str = "last") -> Column:
    """Renames ``array<struct<key, value>>`` fields to properties, dropping unmapped ones.

    When several fields map to one property, the ``last`` (or ``first``) in order wins.
    Returns ``array<struct<prop, field, value>>`` in field order.
    """
    lookup = _alias_lookup(aliases)
    mapped = F.filter(
        F.transform(
            entries,
            lambda e: F.struct(
                F.try_element_at(lookup, e["key"]).alias("prop"), e["key"].alias("field"), e["value"].alias("value")
            ),
        ),
        lambda x: x["prop"].isNotNull(),
    )
    n = F.size(mapped)
    empty = F.array().cast("array<struct<prop:string,field:string,value:variant>>")

    def wins(x, i):
        if keep == "last":
            others = F.when(i + 1 < n, F.slice(mapped, i + 2, F.greatest(n - i - 1, F.lit(1)))).otherwise(empty)
        else:
            others = F.when(i > 0, F.slice(mapped, 1, F.greatest(i, F.lit(1)))).otherwise(empty)
        return ~F.exists(others, lambda y: y["prop"] == x["prop"])

    return F.filter(mapped, wins)


def ordered(df: DataFrame) -> DataFrame:
    """Adds ``_o``: the record's header, payload and officer list in document order."""
    return df.withColumn("_o", F.from_json(F.col("record"), ORDERED_SCHEMA))


def aliased_fields(admitted: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Top-level fields of admitted law-firm records renamed to properties.

    Fields are those of the header followed by those of the payload (without the member
    list); the last field mapping to a property wins.
    """
    lawfirms = ordered(admitted.where(F.col("reject").isNull() & (F.col("model") == LAWYER_MODEL)))
    o = F.col("_o")
    empty = F.create_map().cast("map<string,variant>")
    fields = F.concat(
        F.map_entries(F.coalesce(o["crawler_task_info"], empty)),
        F.map_entries(F.map_filter(F.coalesce(o["basic_lawyer_info"], empty), lambda k, _: k != "lawyerList")),
    )
    return lawfirms.select("ds", "kg_id", "task_id", F.inline(map_fields(fields, aliases, keep="last"))).select(
        "ds", "kg_id", "task_id", "prop", "field", J.compact(F.col("value")).alias("value")
    )


def member_lists(admitted: DataFrame) -> DataFrame:
    """Members of admitted records: lawyers of law firms and officers of companies.

    Columns: ds, kg_id, task_id, list_prop, pos, member (raw JSON text of the member).
    """
    ok = admitted.where(F.col("reject").isNull() & F.col("model").isin(LAWYER_MODEL, OFFICER_MODEL))
    lawyers = F.from_json(F.col("record"), LAWYER_LIST_SCHEMA)["basic_lawyer_info"]["lawyerList"]
    officers = F.from_json(F.col("record"), ORDERED_SCHEMA)["major_person"]
    lst = F.when(F.col("model") == LAWYER_MODEL, lawyers).otherwise(officers)
    prop = F.when(F.col("model") == LAWYER_MODEL, F.lit(LAWYER_LIST_PROP)).otherwise(F.lit(OFFICER_LIST_PROP))
    return ok.select("ds", "kg_id", "task_id", prop.alias("list_prop"), F.posexplode(lst).alias("pos", "member"))


def aliased_members(members: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Member fields renamed to properties: last mapping wins for lawyers, first for officers."""
    fields = F.map_entries(
        F.coalesce(F.from_json(F.col("member"), "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    )
    mapped = F.when(F.col("list_prop") == LAWYER_LIST_PROP, map_fields(fields, aliases, "last")).otherwise(
        map_fields(fields, aliases, "first")
    )
    return members.select("ds", "kg_id", "task_id", "list_prop", "pos", F.inline(mapped)).select(
        "ds", "kg_id", "task_id", "list_prop", "pos", "prop", J.compact(F.col("value")).alias("value")
    )


def prop_value(props: Column, prop: str) -> Column:
    """The Variant value of ``prop`` in an ``array<struct<prop, field, value>>``."""
    hit = F.filter(props, lambda x: x["prop"] == prop)
    return F.get(hit, 0)["value"]


def licence_text(v: Column) -> Column:
    """A licence number folded and trimmed; NULL when missing, empty, blank or ``NONE``."""
    s = T.trim_unicode(T.fold_width(J.scalar_text(v)))
    return F.when((s != "") & (s != "NONE"), s)


def lawyers(admitted: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Distinct lawyer entities of admitted law-firm records, per landing day.

    A member with a usable licence gives ``Lawyer:<licence>``; its name and firm are
    cleaned as company names and its ID document as general text with the resident
    card spelled out.  Nothing is taken from the parent firm.
    """
    members = member_lists(admitted.where(F.col("model") == LAWYER_MODEL))
    fields = F.map_entries(
        F.coalesce(F.from_json(F.col("member"), "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    )
    # the mapped fields are projected once, then read four times
    mapped = members.select("ds", map_fields(fields, aliases, "last").alias("_m"))
    m = F.col("_m")
    raw = mapped.select(
        "ds",
        licence_text(prop_value(m, "P00000065")).alias("licence"),
        J.text(prop_value(m, "P00000019")).alias("_name"),
        J.text(prop_value(m, "P00000001")).alias("_firm"),
        J.text(prop_value(m, "P00000022")).alias("_id_type"),
    ).where(F.col("licence").isNotNull())
    rows = raw.select(
        "ds",
        "licence",
        T.clean_company_name(F.col("_name")).alias("name"),
        T.clean_company_name(F.col("_firm")).alias("firm"),
        V.canonical_id_document(T.normalize_text(F.col("_id_type"))).alias("id_type"),
    )
    return rows.select(
        "ds", F.concat(F.lit(LAWYER_PREFIX), F.col("licence")).alias("local_id"), "licence", "name", "firm", "id_type"
    )


def lawyer_documents(people: DataFrame) -> DataFrame:
    """``local_id<TAB>json`` person documents with ``@local_id`` and ``@type``."""
    doc = F.to_json(
        F.struct(
            F.col("local_id").alias("@local_id"),
            F.array(*[F.lit(t) for t in LAWYER_TYPE]).alias("@type"),
            F.col("name").alias("P00000019"),
            F.col("licence").alias("P00000065"),
            F.col("firm").alias("P00000122"),
            F.col("id_type").alias("P00000022"),
        )
    )
    return people.select("ds", F.concat_ws("\t", F.col("local_id"), doc).alias("line"))


def member_field_values(crawl: DataFrame) -> DataFrame:
    """Every field value of every member record of records that parse (Variant ``value``)."""
    rec = record_text(F.col("line"))
    o = F.from_json(rec, ORDERED_SCHEMA)
    lw = F.from_json(rec, LAWYER_LIST_SCHEMA)["basic_lawyer_info"]["lawyerList"]
    staged = crawl.select(F.concat(F.coalesce(lw, F.array().cast("array<string>")),
                                   F.coalesce(o["major_person"], F.array().cast("array<string>"))).alias("members"),
                          J.is_object(J.parse(rec)).alias("_ok"))
    members = staged.where("_ok").select(F.explode("members").alias("m"))
    return members.select(F.explode(F.from_json(F.col("m"), "map<string,variant>")).alias("field", "value"))


def blank_rule(value: Column) -> dict[str, Column]:
    """Blank strings become ``"NONE"``; JSON null and ``[]`` are removed; the rest stay."""
    s = J.text(value)
    blank = F.coalesce(T.is_blank_member_text(s), F.lit(False))
    removed = J.is_null(value) | F.coalesce(F.size(J.as_list(value)) == 0, F.lit(False))
    raw = J.compact(value)
    return {
        "raw": raw,
        "result": F.when(removed, F.lit(None).cast("string")).when(blank, F.lit('"NONE"')).otherwise(raw),
        "removed": removed,
    }
