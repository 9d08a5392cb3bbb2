"""Document cleaning: the value rules applied inside entity and crawl documents.

Versioned entities (the store) and flat records (crawls) are cleaned in one projection
each: ``transform_values`` walks the properties, ``transform`` walks histories and
record lists, and every leaf string goes through the rule of its property.  Nothing is
shuffled; a document is parsed once and written back as compact JSON.

Order for versioned entities: blanks and general text, then the property's rule (dates,
money, status, names, organisation type, codes, HTML), markup values dropped, then
history repair: identical entries removed (the last kept), stints of one officer or
shareholder merged across overlaps and gaps of up to 14 days, empty member lists
reopened, and current values rebuilt for the properties the repair touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitykit.functions import json as J
from entitykit.functions import text as T
from entitykit.functions import values as V
from entitykit.operators.history import merge_stints, surviving_positions

# properties whose string values are company names (P00000018 only as a bare string)
NAME_PROPS = ["P00000001", "P00000100", "P00000018"]
MEMBER_PROPS = ["P00000015", "P00000018"]
LIST_KEEP_EMPTY = ["P00000031", "P00000050", "P00000081", "P00000095"]
BOUNDS = ["@startTime", "@endTime"]
# strings that mean "blank" for a versioned value
VALUE_BLANKS = ["", " ", "None", "null"]
# and for a string in a property's place, and for a value of a flat record
BARE_BLANKS = ["", " ", "None"]
FLAT_BLANKS = ["", " "]
ALIAS_PROP = "P00000100"


@dataclass
class CleaningRules:
    """Property kinds for the value rules."""

    date_props: list[str] = field(default_factory=list)
    money_props: list[str] = field(default_factory=list)


def _var(s: Column) -> Column:
    return s.cast("variant")


def value_rule(
    prop: Column, s: Column, rules: CleaningRules, top_level: bool = True, blanks: Sequence[str] = tuple(VALUE_BLANKS)
) -> Column:
    """The standard form of a string value of ``prop``.

    Blanks become ``NONE``; markup values become NULL (dropped); otherwise general text,
    then the property's own rule.
    """

    def ruled(t: Column) -> Column:
        r = F.when(prop.isin(NAME_PROPS), T.clean_company_name(s))
        if top_level:
            r = r.when(prop.isin(rules.date_props or ["-"]), V.date_text(t)).when(
                prop.isin(rules.money_props or ["-"]), V.money_parts(t)["text"]
            )
        return (
            r.when(prop == "P00000011", V.canonical_status(t))
            .when(prop == "P00000003", V.canonical_org_type(t))
            .when(prop == "P00000002", V.screen_credit_code(t))
            .when(prop == "P00000016", V.screen_registration_number(t))
            .when(prop == "P00000013", T.strip_html(t))
            .otherwise(t)
        )

    return F.when(s.isin(list(blanks)), F.lit("NONE")).when(T.is_image_markup(s), F.lit(None)).otherwise(
        J.let(T.normalize_text(s), ruled)
    )


def field_rule(prop: Column, fld: Column, s: Column, flat: bool = False) -> Column:
    """The standard form of a string field of a record listed under ``prop``.

    Names are ``P00000001`` and ``P00000019`` fields in flat records, and ``P00000019``
    of shareholders in versioned ones; status, ID document, country, penalty text and
    code rules apply to their fields anywhere.
    """
    is_name = fld.isin("P00000001", "P00000019") if flat else (fld == "P00000019") & (prop == "P00000018")

    def ruled(t: Column) -> Column:
        return (
            F.when(is_name, T.clean_company_name(s))
            .when(fld == "P00000011", V.canonical_status(t))
            .when(fld == "P00000022", V.canonical_id_document(t))
            .when(fld == "P00000023", V.canonical_country(t))
            .when(fld == "P00000057", T.clean_penalty_text(s))
            .when(fld == "P00000016", V.screen_registration_number(t))
            .when(fld == "P00000002", V.screen_credit_code(t))
            .otherwise(t)
        )

    return F.when(s.isin(VALUE_BLANKS) | s.rlike(r"(?U)^\s*$"), F.lit("NONE")).otherwise(J.let(T.normalize_text(s), ruled))


def bare_rule(prop: Column, s: Column, rules: CleaningRules) -> Column:
    """The standard form of a string that stands where a versioned property should.

    Blanks become ``NONE``, dates and money are rewritten, and a value that starts with a
    tag becomes NULL (dropped).
    """
    ruled = (
        F.when(s.isin(BARE_BLANKS), F.lit("NONE"))
        .when(s == "NONE", s)
        .when(prop.isin(rules.date_props or ["-"]), V.date_text(s))
        .when(prop.isin(rules.money_props or ["-"]), V.money_parts(s)["text"])
        .otherwise(s)
    )
    return F.when(prop.isin(LIST_KEEP_EMPTY), s).when(~T.starts_with_tag(s), ruled)


def _string_rule(x: Column, rule) -> Column:
    """Applies ``rule`` to the text of a string Variant, binding the text once."""
    return J.let(J.text(x), lambda s: F.when(s.isNotNull(), _var(rule(s))).otherwise(x))


def _clean_record(prop: Column, r: Column, flat: bool = False) -> Column:
    """A listed record (Variant object) with its string fields cleaned; null fields removed.

    Aliases are listed as plain strings and cleaned as company names.
    """
    obj = J.as_object(r)
    cleaned = F.transform_values(
        F.map_filter(obj, lambda k, x: ~J.is_null(x)),
        lambda k, x: F.when(k.startswith("@"), x).otherwise(_string_rule(x, lambda s: field_rule(prop, k, s, flat))),
    )
    return F.when(obj.isNotNull(), F.to_variant_object(cleaned)).when(
        prop == ALIAS_PROP, _string_rule(r, T.clean_company_name)
    ).otherwise(r)


def _clean_entry(prop: Column, e: Column, rules: CleaningRules) -> Column:
    """A history entry: its ``@value`` by the value rule, other fields by the field rule."""
    obj = J.as_object(e)
    cleaned = F.transform_values(
        F.map_filter(obj, lambda k, x: ~J.is_null(x)),
        lambda k, x: F.when(
            k == "@value", _string_rule(x, lambda s: F.coalesce(value_rule(prop, s, rules, top_level=False), F.lit("NONE")))
        ).when(k.startswith("@"), x).otherwise(_string_rule(x, lambda s: field_rule(prop, k, s))),
    )
    return F.when(obj.isNotNull(), F.to_variant_object(cleaned)).otherwise(e)


def _reopen(e: Column) -> Column:
    obj = J.as_object(e)
    reopened = F.map_concat(
        F.map_filter(obj, lambda k, _: k != "@endTime"), F.create_map(F.lit("@endTime"), _var(F.lit("unknown")))
    )
    return F.when(obj.isNotNull(), F.to_variant_object(reopened)).otherwise(e)


def _is_open(e: Column) -> Column:
    return J.is_object(e) & (F.coalesce(J.text(J.get(e, "@endTime")), F.lit("")) == "unknown")


def clean_property(prop: Column, pv: Column, rules: CleaningRules) -> Column:
    """One versioned property (Variant object) cleaned and its history repaired.

    Returns NULL when the property is to be removed (null or markup value, or an
    emptied history).  Each intermediate value is bound once with ``let``.
    """
    def read(val: Column) -> Column:
        # the type is found once; for a long list that costs more than the cleaning itself
        return J.let(J.kind(val), lambda kind: F.struct(
            pv.alias("pv"),
            val.alias("val"),
            J.as_list(J.get(pv, "@history")).alias("hist"),
            F.when(kind == "array", J.as_list(val)).alias("items"),
            F.coalesce(kind == "string", F.lit(False)).alias("is_str"),
            F.when(kind == "string", F.try_variant_get(val, "$", "string")).alias("s"),
            kind.alias("kind"),
        ))

    base = J.let(J.get(pv, "@value"), read)
    return J.let(base, lambda b: J.let(_stage_values(prop, b, rules), lambda c: J.let(_stage_history(prop, c), _assemble)))


def _stage_values(prop: Column, b: Column, rules: CleaningRules) -> Column:
    money_number = prop.isin(rules.money_props or ["-"]) & (b["kind"] == "number")
    new_val = (
        F.when(b["is_str"], _var(value_rule(prop, b["s"], rules)))
        .when(money_number, _var(V.money_parts(F.concat(J.compact(b["val"]), F.lit("万元")))["text"]))
        .when(b["items"].isNotNull(), F.to_variant_object(F.transform(b["items"], lambda r: _clean_record(prop, r))))
        .otherwise(b["val"])
    )
    cleaned_hist = F.transform(b["hist"], lambda e: _clean_entry(prop, e, rules))
    return F.struct(
        b["pv"].alias("pv"), b["val"].alias("val"), b["hist"].alias("hist"), b["items"].alias("items"),
        b["is_str"].alias("is_str"), new_val.alias("new_val"), cleaned_hist.alias("cleaned_hist"),
        prop.isin(MEMBER_PROPS).alias("member"), prop.isin(LIST_KEEP_EMPTY).alias("keep_empty"),
    )


def _stage_history(prop: Column, c: Column) -> Column:
    """Identical entries removed (the last kept), then empty member lists reopened."""

    def repair(kept: Column) -> Column:
        deduped = F.size(kept) < F.size(c["cleaned_hist"])

        def after_merge(merged: Column) -> Column:
            merged_some = F.size(merged) < F.size(kept)
            reopen = c["member"] & (F.size(c["items"]) == 0) & (F.size(merged) > 0)
            repaired = F.when(reopen, F.transform(merged, _reopen)).otherwise(merged)
            return F.struct(
                c["pv"].alias("pv"), c["val"].alias("val"), c["hist"].alias("hist"), c["items"].alias("items"),
                c["is_str"].alias("is_str"), c["new_val"].alias("new_val"), c["keep_empty"].alias("keep_empty"),
                repaired.alias("repaired"), (deduped | merged_some | reopen).alias("touched"),
            )

        return J.let(F.when(c["member"] & (F.size(kept) > 1), merge_stints(kept)).otherwise(kept), after_merge)

    kept = F.when(
        F.size(c["cleaned_hist"]) > 1,
        F.transform(surviving_positions(c["cleaned_hist"]), lambda i: F.get(c["cleaned_hist"], i)),
    ).otherwise(c["cleaned_hist"])
    return J.let(kept, repair)


def _assemble(d: Column) -> Column:
    """Rebuilds the property: the current value recomputed where the repair touched it."""
    repaired = d["repaired"]
    open_entries = F.filter(repaired, _is_open)
    rebuilt_list = F.parse_json(F.concat(F.lit("["), F.concat_ws(",", F.array_distinct(
        F.transform(open_entries, lambda e: J.without_keys(e, BOUNDS)))), F.lit("]")))
    last_open = F.get(open_entries, F.size(open_entries) - 1)
    final_val = (
        F.when(d["touched"] & d["items"].isNotNull(), rebuilt_list)
        .when(d["touched"] & d["is_str"] & (F.size(open_entries) > 0), J.get(last_open, "@value"))
        .otherwise(d["new_val"])
    )
    rest = F.map_filter(J.as_object(d["pv"]), lambda k, x: ~k.isin("@value", "@history") & ~J.is_null(x))

    def build(fv: Column) -> Column:
        with_val = F.when(fv.isNotNull() & ~J.is_null(fv), F.map_concat(rest, F.create_map(F.lit("@value"), fv))).otherwise(rest)
        out = F.when(
            d["hist"].isNotNull(), F.map_concat(with_val, F.create_map(F.lit("@history"), F.to_variant_object(repaired)))
        ).otherwise(with_val)
        emptied = (
            (d["hist"].isNotNull() & (F.size(repaired) == 0) & ~d["keep_empty"])
            | J.is_null(d["val"])
            | (d["is_str"] & d["new_val"].isNull())
        )
        return F.when(emptied, F.lit(None).cast("variant")).otherwise(F.to_variant_object(out))

    return J.let(final_val, build)


def clean_entity(v: Column, rules: CleaningRules) -> Column:
    """A versioned entity document (Variant) cleaned, as compact JSON text."""
    obj = J.as_object(v)
    cleaned = F.transform_values(
        obj,
        lambda k, pv: F.when(k.startswith("@"), F.when(J.is_string(pv), _var(
            F.when(J.text(pv).isin(VALUE_BLANKS), F.lit("NONE")).otherwise(J.text(pv)))).otherwise(pv))
        .when(J.is_object(pv), clean_property(k, pv, rules))
        .otherwise(_string_rule(pv, lambda s: bare_rule(k, s, rules))),
    )
    return F.to_json(F.map_filter(cleaned, lambda k, x: x.isNotNull() & ~J.is_null(x)))


def clean_flat(fields: Column, rules: CleaningRules) -> Column:
    """A flat record given as ``array<struct<prop, value>>`` cleaned into a JSON object.

    Header fields (``@...``) stay as they are.
    Strings go through the value rule; invalid dates are deleted at the top level; lists
    of records have their string fields cleaned; null values go, and so do empty lists
    except those of branches, penalties, sanctions and irregularities, where empty is a
    statement.
    """
    def one(x):
        prop, val = x["prop"], x["value"]
        s = J.text(val)
        ruled = value_rule(prop, s, rules, blanks=FLAT_BLANKS)
        bad_date = prop.isin(rules.date_props or ["-"]) & ~F.coalesce(V.date_valid(ruled), F.lit(False))
        items = J.as_list(val)
        cleaned = (
            F.when(prop.startswith("@"), val)
            .when(J.is_string(val), F.when(bad_date, F.lit(None).cast("variant")).otherwise(_var(ruled)))
            .when(items.isNotNull() & (F.size(items) > 0),
                  F.to_variant_object(F.transform(items, lambda r: _clean_record(prop, r, flat=True))))
            .when(items.isNotNull() & prop.isin(LIST_KEEP_EMPTY), val)
            .when(items.isNotNull(), F.lit(None).cast("variant"))
            .otherwise(val)
        )
        return F.struct(prop.alias("prop"), cleaned.alias("value"))

    entries = F.filter(F.transform(fields, one), lambda x: x["value"].isNotNull() & ~J.is_null(x["value"]))
    return F.to_json(F.map_from_entries(entries))
