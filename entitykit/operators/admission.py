"""Admission checks on refreshed entity documents.

Every check looks at one document on its own and yields violation rows
``(code, prop, path, value)``: ``path`` names the location as the property key, then
``@history``, a 0-based index and a field, joined by ``/``; ``prop`` is the top-level
property concerned.  A document that cannot be parsed yields a violation, never a failed
job, and failing documents are reported, not withheld.

All checks run in one pass: the document is parsed once, its properties are exploded once,
and each check contributes an array of violations that is concatenated and inlined.  No
check needs a shuffle; only the final de-duplication does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.functions import json as J

VIOLATION_TYPE = "array<struct<check:string,code:string,prop:string,path:string,value:string>>"
VIOLATION_COLUMNS = ["code", "prop", "path", "value"]

ENVELOPE_FIELDS = ["@kg_id", "@type", "@creatTime"]
# properties whose values are dates for the admission date check
DATE_PROPS = ["P00000006", "P00000007", "P00000008", "P00000010", "P00000024"]
DATE_CODE = "P00000006"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
# properties whose current value is checked against the vocabulary
TOP_VOCAB_PROPS = ["P00000003", "P00000011"]
# record fields checked against the vocabulary inside any property
FIELD_VOCAB_PROPS = ["P00000022", "P00000023"]
STRUCT_PROP = "P00000012"
MEMBER_PROPS = ["P00000015", "P00000018"]
MEMBER_CODE = "P00000099"
MEMBER_IGNORED = ["@startTime", "@endTime", "@updateTime"]
DUPLICATE_CODE = "P00000098"
DUPLICATE_EXEMPT = ["P00000095"]

ALL_CHECKS = (
    "envelopes",
    "property_shapes",
    "struct_values",
    "vocabulary",
    "date_values",
    "repeated_members",
    "duplicate_history",
)


@dataclass(frozen=True)
class AdmissionRules:
    """What the checks compare against: checked properties and allowed values."""

    checked_props: list[str]
    vocab: dict[str, list[str]] = field(default_factory=dict)
    date_props: list[str] = field(default_factory=lambda: list(DATE_PROPS))
    duplicate_exempt: list[str] = field(default_factory=lambda: list(DUPLICATE_EXEMPT))

    def signature(self) -> tuple:
        return (
            tuple(self.checked_props),
            tuple((k, tuple(v)) for k, v in sorted(self.vocab.items())),
            tuple(self.date_props),
            tuple(self.duplicate_exempt),
        )


def _empty() -> Column:
    return F.array().cast(VIOLATION_TYPE)


def _viol(check: str, code, prop, path, value) -> Column:
    def c(x):
        return x if isinstance(x, Column) else F.lit(x).cast("string")

    return F.struct(
        F.lit(check).alias("check"),
        c(code).alias("code"),
        c(prop).alias("prop"),
        c(path).alias("path"),
        c(value).alias("value"),
    )


def _path(*parts) -> Column:
    return F.concat_ws("/", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])


def _field(obj: Column, name: str) -> Column:
    """A field of an object that was read as a map, NULL if it is absent.

    A lookup in a Variant is slow when the field is absent.
    """
    return F.try_element_at(obj, F.lit(name))


def envelope_check(doc: Column) -> Column:
    """``002`` for a document that is not a JSON object; else ``003`` absent, ``011`` null header."""
    fields = [
        F.when(doc.isNull(), None).when(_field(doc, f).isNull(), _viol("envelopes", "003", f, f, None)).when(
            J.is_null(_field(doc, f)), _viol("envelopes", "011", f, f, None)
        )
        for f in ENVELOPE_FIELDS
    ]
    return F.array(F.when(doc.isNull(), _viol("envelopes", "002", None, "$", None)), *fields)


def _property_columns(pv: Column) -> list[list[Column]]:
    """What the checks read of a property, in steps that build on each other.

    ``_hist`` is the history, ``_entries`` and ``_records`` are the objects of the history and of
    the listed value, with NULL for what is no object.
    """
    objects = "array<map<string,variant>>"
    value, hist = F.col("_value"), F.col("_raw")
    return [
        [J.as_object(pv).alias("_fields"), F.when(~J.is_object(pv), J.compact(pv)).alias("_other")],
        [
            F.col("_fields").isNotNull().alias("_is_object"), "_other", _field(F.col("_fields"), "@value").alias("_value"),
            _field(F.col("_fields"), "@history").alias("_raw"), J.is_null(_field(F.col("_fields"), "@structValue")).alias("_no_struct"),
        ],
        [
            "_is_object", "_other", "_no_struct", value.isNull().alias("_absent"), J.is_null(value).alias("_null"),
            F.when(~J.is_object(value) & ~J.is_list(value), J.text(value)).alias("_text"),
            F.try_variant_get(value, "$", objects).alias("_records"), J.as_list(hist).alias("_hist"),
            F.try_variant_get(hist, "$", objects).alias("_entries"),
            F.when(hist.isNotNull() & ~J.is_list(hist), J.compact(hist)).alias("_no_list"),
        ],
    ]


def _bad_word(rules: AdmissionRules, code: str, s: Column) -> Column:
    # Spark looks a longer list up by hash
    return s.isNotNull() & ~s.isin(rules.vocab.get(code, []))


def _bad_date(s: Column) -> Column:
    return s.isNotNull() & (s != "NONE") & ~s.rlike(DATE_SHAPE)


def _in(prop: Column, names: Sequence[str]) -> Column:
    return prop.isin(list(names)) if names else F.lit(False)


def _top_violations(checks: Sequence[str], prop: Column, rules: AdmissionRules) -> list[Column]:
    """The violations of a property itself, each NULL if there is none."""
    is_object, text = F.col("_is_object"), F.col("_text")
    at_value = _path(prop, "@value")
    found = []
    if "property_shapes" in checks:
        checked = _in(prop, rules.checked_props)
        found += [
            F.when(checked & ~is_object, _viol("property_shapes", "004", prop, prop, F.col("_other"))),
            F.when(checked & is_object & F.col("_absent"), _viol("property_shapes", "006", prop, prop, None)),
            F.when(checked & F.col("_null"), _viol("property_shapes", "009", prop, at_value, "null")),
            F.when(checked & F.col("_no_list").isNotNull(), _viol("property_shapes", "007", prop, _path(prop, "@history"), F.col("_no_list"))),
        ]
    if "struct_values" in checks:
        found.append(F.when(
            (prop == STRUCT_PROP) & F.col("_no_struct"), _viol("struct_values", "005", prop, _path(prop, "@structValue"), "null")
        ))
    if "vocabulary" in checks:
        found += [
            F.when((prop == code) & _bad_word(rules, code, text), _viol("vocabulary", code, prop, at_value, text)) for code in TOP_VOCAB_PROPS
        ]
    if "date_values" in checks:
        found.append(F.when(_in(prop, rules.date_props) & _bad_date(text), _viol("date_values", DATE_CODE, prop, at_value, text)))
    return found


def _field_violations(prop: Column, where: str, record: Column, i: Column, rules: AdmissionRules) -> list[Column]:
    """Fields of a listed record or history entry whose values are outside the vocabulary."""
    def outside(code: str) -> Column:
        return J.let(J.text(_field(record, code)), lambda s: F.when(
            _bad_word(rules, code, s), _viol("vocabulary", code, prop, _path(prop, where, i.cast("string"), code), s)
        ))

    return [outside(code) for code in FIELD_VOCAB_PROPS]


def _entry_violations(checks: Sequence[str], prop: Column, entry: Column, i: Column, rules: AdmissionRules) -> Column:
    """The violations of one history entry, with NULL slots."""
    def at(*parts) -> Column:
        return _path(prop, "@history", i.cast("string"), *parts)

    found, nulls = [], _empty()
    if "property_shapes" in checks:
        checked = _in(prop, rules.checked_props)
        found.append(F.when(checked & entry.isNull(), _viol("property_shapes", "008", prop, at(), J.compact(F.get(F.col("_hist"), i)))))
        nulls = F.when(checked & entry.isNotNull(), F.transform(
            F.map_keys(F.map_filter(entry, lambda _, x: F.is_variant_null(x))),
            lambda name: _viol("property_shapes", "010", prop, at(name), "null"),
        )).otherwise(nulls)
    if "struct_values" in checks:
        found.append(F.when(
            (prop == STRUCT_PROP) & J.is_null(_field(entry, "@structValue")), _viol("struct_values", "005", prop, at("@structValue"), "null")
        ))
    text = J.text(_field(entry, "@value"))
    if "vocabulary" in checks:
        found += [
            F.when((prop == code) & _bad_word(rules, code, text), _viol("vocabulary", code, prop, at("@value"), text)) for code in TOP_VOCAB_PROPS
        ]
        found += _field_violations(prop, "@history", entry, i, rules)
    if "date_values" in checks:
        found.append(F.when(_in(prop, rules.date_props) & _bad_date(text), _viol("date_values", DATE_CODE, prop, at("@value"), text)))
    return F.concat(F.array(*found).cast(VIOLATION_TYPE), nulls)


def _repeats(check: str, code: str, prop: Column, where: Column, payload) -> Column:
    """A violation if two history entries have one ``payload``; a shorter history is not printed."""
    hist = F.col("_hist")
    repeated = where & (F.size(hist) > 1) & J.let(F.transform(hist, payload), J.has_repeats)
    return F.when(repeated, _viol(check, code, prop, _path(prop, "@history"), None))


def violations(
    df: DataFrame,
    rules: AdmissionRules,
    checks: Sequence[str] = ALL_CHECKS,
    id_cols: Sequence[str] = ("ds", "hour", "key"),
    doc_col: str = "doc",
    keep_check: bool = False,
) -> DataFrame:
    """Violation rows of ``checks`` for every document of ``df``, one row per location.

    Rows are not de-duplicated here, so the operator also runs on a stream without state.
    """
    unknown = set(checks) - set(ALL_CHECKS)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    ids = [F.col(c) for c in id_cols]
    docs = df.select(*ids, J.as_object(J.parse(doc_col)).alias("_doc"))
    env = envelope_check(F.col("_doc")) if "envelopes" in checks else _empty()
    if any(c != "envelopes" for c in checks):
        staged = docs.select(*ids, env.alias("_env"), F.posexplode_outer("_doc").alias("_pos", "_prop", "_pv"))
        kept = [*ids, F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_env")).otherwise(_empty()).alias("_env"), "_prop"]
        for columns in _property_columns(F.col("_pv")):
            staged = staged.select(*kept, *columns)
            kept = [*ids, "_env", "_prop"]
        # the arrays are built before they are inlined, since Spark compiles no generator that holds a lambda
        staged = staged.select(*ids, "_env", _property_violations(tuple(checks), rules).alias("_found"))
        out = staged.select(*ids, F.inline(F.concat("_env", "_found")))
    else:
        out = docs.select(*ids, F.inline(env))
    out = out.where("code is not null")
    cols = [*id_cols, *(["check"] if keep_check else []), *VIOLATION_COLUMNS]
    return out.select(*cols)


_EXPRESSIONS: dict[tuple, Column] = {}


def _property_violations(checks: tuple, rules: AdmissionRules) -> Column:
    """The per-property violation array for ``checks``, built once per rule set.

    The expression is large; building it goes through thousands of calls into the JVM,
    so it is kept and reused by every query over the same rules.
    """
    spark = SparkSession.getActiveSession()
    key = (spark.conf.get("spark.app.id", None) if spark else None, checks, rules.signature())
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = _build_property_violations(checks, rules)
    return _EXPRESSIONS[key]


def _build_property_violations(checks: tuple, rules: AdmissionRules) -> Column:
    prop, hist, records = F.col("_prop"), F.col("_hist"), F.col("_records")
    top = _top_violations(checks, prop, rules)
    if "repeated_members" in checks:
        top.append(_repeats(
            "repeated_members", MEMBER_CODE, prop, prop.isin(MEMBER_PROPS), lambda e: J.without_keys(e, MEMBER_IGNORED)
        ))
    if "duplicate_history" in checks:
        top.append(_repeats("duplicate_history", DUPLICATE_CODE, prop, ~_in(prop, rules.duplicate_exempt), J.compact))
    parts = [F.array(*top).cast(VIOLATION_TYPE)]
    if {"property_shapes", "struct_values", "vocabulary", "date_values"} & set(checks):
        parts.append(F.when(F.size(hist) > 0, F.flatten(F.transform(
            F.col("_entries"), lambda e, i: _entry_violations(checks, prop, e, i, rules)
        ))).otherwise(_empty()))
    if "vocabulary" in checks:
        parts.append(F.when(F.size(records) > 0, F.flatten(F.transform(
            records, lambda r, i: F.array(*_field_violations(prop, "@value", r, i, rules))
        ))).otherwise(_empty()))
    return F.when(prop.isNotNull(), F.concat(*parts)).otherwise(_empty())


def violation_report(viol: DataFrame, group_cols: Sequence[str] = ("ds", "hour", "key")) -> DataFrame:
    """Per failing entity, its distinct codes and out-of-vocabulary values, both sorted.

    ``viol`` must carry the ``check`` column.  Clean entities have no violations and so
    give no row.
    """
    return viol.groupBy(*group_cols).agg(
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.array_sort(
            F.collect_set(F.when(F.col("check") == "vocabulary", F.col("value")))
        ).alias("oov"),
    )
