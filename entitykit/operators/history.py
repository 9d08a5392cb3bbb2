"""Attribute histories: de-duplication, tenure merging, reopening and current values.

A property's ``@history`` is a list of entries with ``@startTime``, ``@endTime``
(``unknown`` = still open) and ``@updateTime``.  The operators below work on the parsed
store; per-document work stays in higher-order functions of one projection, and tenure
merging is a gaps-and-islands window over the exploded entries.

Repeated store rows are recognised by a SHA-256 digest of the document text, so the
documents themselves never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.functions import values as V

MEMBER_PROPS = ["P00000015", "P00000018"]
OPEN_END = "unknown"
MERGE_GAP_DAYS = 14
# day numbers standing for unbounded starts and ends while merging
_NEG_INF, _POS_INF = -(10**9), 10**9


def with_doc_id(store: DataFrame) -> DataFrame:
    """Parsed object documents with a digest identifying the document text."""
    return store.select("key", F.sha2(F.col("doc"), 256).alias("_doc_id"), F.explode(J.objects("doc")).alias("v"))


def _hist(pv: Column) -> Column:
    return J.as_list(J.get(pv, "@history"))


def history_props(store: DataFrame) -> DataFrame:
    """One row per document and property whose ``@history`` is a list."""
    docs = with_doc_id(store)
    props = docs.select("key", "_doc_id", F.explode(J.as_object(F.col("v"))).alias("prop", "pv"))
    return props.select("key", "_doc_id", "prop", "pv", _hist(F.col("pv")).alias("hist")).where(F.col("hist").isNotNull())


def surviving_positions(hist: Column) -> Column:
    """0-based positions of entries with no equal entry later (JSON equality).

    Each entry is printed once; a history without repeats (the common case) keeps every
    position without the pairwise search.
    """

    def positions(canon: Column) -> Column:
        n = F.size(canon)
        every = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        rev = F.reverse(canon)
        last_only = F.filter(every, lambda i: (n - F.array_position(rev, F.get(canon, i))) == i)
        return F.when(J.has_repeats(canon), last_only).otherwise(every).cast("array<int>")

    return J.let(F.transform(hist, lambda e: J.compact(e)), positions)


def dedupe_history(store: DataFrame) -> DataFrame:
    """Per document and property: kept entry positions (last of each repeat) and the count removed."""
    hp = history_props(store)
    kept = surviving_positions(F.col("hist"))
    out = hp.select("key", "_doc_id", "prop", kept.alias("kept"), F.size("hist").alias("_n"))
    return (
        out.select("key", "_doc_id", "prop", "kept", (F.col("_n") - F.size("kept")).cast("int").alias("removed"))
        .distinct()
        .drop("_doc_id")
    )


def member_entries(store: DataFrame, props: list[str] = MEMBER_PROPS) -> DataFrame:
    """Object entries of member histories, pooled per key, repeated documents once.

    Columns: key, prop, pos, entry (Variant), start_text, end_text.
    """
    docs = with_doc_id(store)
    per_prop = docs.select(
        "key",
        "_doc_id",
        F.explode(F.array(*[F.struct(F.lit(p).alias("prop"), _hist(J.get(F.col("v"), p)).alias("hist")) for p in props])).alias("h"),
    ).select("key", "_doc_id", "h.prop", "h.hist")
    entries = per_prop.select("key", "_doc_id", "prop", F.posexplode("hist").alias("pos", "entry")).where(
        J.is_object(F.col("entry"))
    )
    e = F.col("entry")
    return entries.select(
        "key", "_doc_id", "prop", "pos", "entry",
        J.text(J.get(e, "@startTime")).alias("start_text"),
        J.text(J.get(e, "@endTime")).alias("end_text"),
    )


def merge_tenures(store: DataFrame, gap_days: int = MERGE_GAP_DAYS) -> DataFrame:
    """Merged stints per (key, prop, member): overlapping or within ``gap_days``, transitively.

    A member is the entry without its bounds (``@updateTime`` counts).  Unknown or
    unreadable bounds are unbounded.  Gaps and islands: entries are ordered by start;
    a new island begins when the start lies more than ``gap_days`` after the largest end
    seen so far.
    """
    entries = member_entries(store).dropDuplicates(["key", "_doc_id", "prop", "pos"])
    member = J.without_keys(F.col("entry"), ["@startTime", "@endTime"])
    epoch = F.lit("1970-01-01").cast("date")
    s_day = F.datediff(V.iso_date(F.col("start_text")), epoch)
    e_day = F.datediff(V.iso_date(F.col("end_text")), epoch)
    stints = entries.select(
        "key", "prop", member.alias("member"),
        F.coalesce(s_day, F.lit(_NEG_INF)).alias("s"),
        F.coalesce(e_day, F.lit(_POS_INF)).alias("e"),
    )
    part = Window.partitionBy("key", "prop", "member").orderBy("s", "e")
    prev_end = F.max("e").over(part.rowsBetween(Window.unboundedPreceding, -1))
    flagged = stints.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap_days), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    merged = flagged.groupBy("key", "prop", "member", "_island").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.count(F.lit(1)).cast("int").alias("stints")
    )
    return merged.select(
        "key", "prop", "member",
        F.when(F.col("s") > _NEG_INF, F.date_add(epoch, F.col("s"))).alias("start"),
        F.when(F.col("e") < _POS_INF, F.date_add(epoch, F.col("e"))).alias("end"),
        "stints",
    )


def reopen_history(store: DataFrame, props: list[str] = MEMBER_PROPS) -> DataFrame:
    """Member histories whose current list is empty: how many entries get reopened."""
    docs = with_doc_id(store)
    v = F.col("v")
    rows = docs.select(
        "key", "_doc_id",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(p).alias("prop"),
                    J.as_list(J.get(v, p, "@value")).alias("val"),
                    J.as_list(J.get(v, p, "@history")).alias("hist"),
                )
                for p in props
            ])
        ).alias("h"),
    ).select("key", "_doc_id", "h.*")
    qualifying = rows.where((F.size("val") == 0) & (F.size("hist") > 0))
    objs = F.filter(F.col("hist"), lambda e: J.is_object(e))
    per_doc = qualifying.select(
        "key", "_doc_id", "prop",
        F.size(F.filter(objs, lambda e: F.coalesce(J.text(J.get(e, "@endTime")) != OPEN_END, F.lit(True)))).alias("reopened"),
        F.size(objs).alias("entries"),
    ).distinct()
    return per_doc.groupBy("key", "prop").agg(
        F.sum("reopened").cast("int").alias("reopened"), F.sum("entries").cast("int").alias("entries")
    )


def reopen_entries(hist: Column) -> Column:
    """The history with every object entry's ``@endTime`` set to ``unknown`` (as JSON texts)."""
    return F.transform(
        hist,
        lambda e: F.when(
            J.is_object(e),
            F.to_json(F.map_concat(
                F.map_filter(J.as_object(e), lambda k, _: k != "@endTime"),
                F.create_map(F.lit("@endTime"), F.parse_json(F.lit('"unknown"'))),
            )),
        ).otherwise(J.compact(e)),
    )


def _is_open(e: Column) -> Column:
    return J.is_object(e) & (F.coalesce(J.text(J.get(e, "@endTime")), F.lit("")) == OPEN_END)


def rebuild_current(store: DataFrame) -> DataFrame:
    """Current values recomputed from the open entries of each list history."""
    hp = history_props(store)
    pv, hist = F.col("pv"), F.col("hist")
    val = J.get(pv, "@value")
    open_entries = F.filter(hist, _is_open)
    last_open = F.get(open_entries, F.size(open_entries) - 1)
    any_open = F.size(open_entries) > 0
    scalar = J.is_string(val)
    members = F.array_distinct(F.transform(open_entries, lambda e: J.without_keys(e, ["@startTime", "@endTime"])))
    out = hp.where(scalar | J.is_list(val)).select(
        "key", "_doc_id", "prop",
        F.when(scalar, F.when(any_open, J.text(J.get(last_open, "@value"))).otherwise(J.text(val))).alias("value"),
        F.when(scalar, F.when(any_open, J.text(J.get(last_open, "@updateTime"))).otherwise(J.text(J.get(pv, "@updateTime")))).alias("update_time"),
        F.when(~scalar, members).alias("members"),
    )
    return out.distinct().drop("_doc_id")


def name_periods(store: DataFrame) -> DataFrame:
    """Company-name history as a slowly changing dimension: one period per name."""
    docs = with_doc_id(store)
    hist = F.coalesce(_hist(J.get(F.col("v"), "P00000001")), F.array().cast("array<variant>"))
    entries = docs.select("key", F.explode(hist).alias("e")).where(J.is_object(F.col("e")))
    e = F.col("e")
    rows = entries.select(
        "key",
        J.text(J.get(e, "@value")).alias("name"),
        J.text(J.get(e, "@startTime")).alias("start_text"),
        J.text(J.get(e, "@endTime")).alias("end_text"),
    ).where(F.col("name").isNotNull()).distinct()
    return rows.select(
        "key", "name",
        V.iso_date(F.col("start_text")).alias("start"),
        V.iso_date(F.col("end_text")).alias("end"),
        F.coalesce(F.col("end_text") == OPEN_END, F.lit(False)).alias("current"),
    )


def tenure_table(store: DataFrame) -> DataFrame:
    """One row per distinct member tenure entry of officer and shareholder histories."""
    entries = member_entries(store)
    member = J.without_keys(F.col("entry"), ["@startTime", "@endTime", "@updateTime"])
    rows = entries.select(
        "key", "prop", member.alias("member"),
        J.text(J.get(F.col("entry"), "P00000019")).alias("name"),
        "start_text", "end_text",
    ).distinct()
    return rows.select(
        "key", "prop", "member", "name",
        V.iso_date(F.col("start_text")).alias("start"),
        V.iso_date(F.col("end_text")).alias("end"),
    )


_STINT = "struct<m:string,s:int,e:int,i:int,first:string,last:string,n:int>"


def _day(text: Column, unbounded: int) -> Column:
    epoch = F.lit("1970-01-01").cast("date")
    return F.coalesce(F.datediff(V.iso_date(text), epoch), F.lit(unbounded))


def merge_stints(hist: Column, gap_days: int = MERGE_GAP_DAYS) -> Column:
    """One document's member history with stints of the same member merged.

    Works inside the document (no shuffle): entries are keyed by the member (the entry
    without its bounds), sorted by member and start, and folded with ``aggregate``: a
    stint starting at most ``gap_days`` after the running end of the same member extends
    it.  A merged stint keeps its first entry with the outer bounds written back as their
    sources spell them (``unknown`` where absent); entries keep the order of their first
    appearance.  Entries that merge with no other pass through unchanged.
    """
    keyed = F.transform(
        hist,
        lambda e, i: F.struct(
            F.when(J.is_object(e), J.without_keys(e, ["@startTime", "@endTime"])).alias("m"),
            _day(J.text(J.get(e, "@startTime")), _NEG_INF).alias("s"),
            _day(J.text(J.get(e, "@endTime")), _POS_INF).alias("e"),
            i.alias("i"),
            J.text(J.get(e, "@startTime")).alias("first"),
            J.text(J.get(e, "@endTime")).alias("last"),
            F.lit(1).alias("n"),
        ),
    )

    def fold(keyed: Column) -> Column:
        objects = F.array_sort(F.filter(keyed, lambda x: x["m"].isNotNull()))
        stints = F.aggregate(objects, F.array().cast(f"array<{_STINT}>"), _merge_step(gap_days))
        others = F.transform(F.filter(keyed, lambda x: x["m"].isNull()), lambda x: F.struct(
            F.lit(None).cast("string").alias("m"), x["s"], x["e"], x["i"], x["first"], x["last"], x["n"]))
        return F.array_sort(F.concat(stints, others), lambda a, b: a["i"] - b["i"])

    def rebuild(x):
        e = F.get(hist, x["i"])
        bounds = F.create_map(
            F.lit("@startTime"), F.coalesce(x["first"], F.lit(OPEN_END)).cast("variant"),
            F.lit("@endTime"), F.coalesce(x["last"], F.lit(OPEN_END)).cast("variant"),
        )
        rest = F.map_filter(J.as_object(e), lambda k, _: ~k.isin("@startTime", "@endTime"))
        return F.when(x["n"] == 1, e).otherwise(F.to_variant_object(F.map_concat(rest, bounds)))

    return F.transform(J.let(keyed, fold), rebuild)


def _merge_step(gap_days: int):
    def step(acc, x):
        last = F.get(acc, F.size(acc) - 1)
        joins = (F.size(acc) > 0) & (last["m"] == x["m"]) & (x["s"] <= last["e"] + gap_days)
        merged = F.struct(last["m"].alias("m"), last["s"].alias("s"), F.greatest(last["e"], x["e"]).alias("e"),
                          F.least(last["i"], x["i"]).alias("i"), last["first"].alias("first"),
                          F.when(x["e"] > last["e"], x["last"]).otherwise(last["last"]).alias("last"),
                          (last["n"] + 1).alias("n"))
        return F.when(joins, F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(merged))).otherwise(
            F.concat(acc, F.array(x))
        )

    return step
