"""Column expressions over JSON documents, read through Spark's Variant type.

A document is parsed once with ``parse``; unparseable text becomes NULL instead of failing
the job.  Variant keeps the differences the store cares about: a key that is absent
(SQL NULL from a path lookup), a key holding JSON ``null`` (``is_variant_null``), and the
JSON type of every value.  ``to_json`` of a Variant is compact, with object keys in ascending
order and non-ASCII characters unescaped, so it doubles as a canonical form for comparing
JSON values regardless of key order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# stands behind a text while it is parsed, and is found again only if nothing follows the value
_END = "\u0000"


def parse(text: Column | str) -> Column:
    """Variant of a JSON text, NULL when the text is not valid JSON.

    Text after the value makes it invalid, though Spark's own parser would stop before it.
    So does a key that an object repeats.  Integers of more than 38 digits become doubles.
    """
    ended = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f",{json.dumps(_END)}]")))
    parts = F.try_variant_get(ended, "$", "array<variant>")
    # an index rather than a condition around the value, so that Spark parses the text once
    return F.get(parts, F.when(F.try_variant_get(F.get(parts, 1), "$", "string") == _END, 0))


def objects(text: Column | str) -> Column:
    """To explode: the Variant of a text that is a JSON object, nothing for other texts.

    A filter on a parsed column makes Spark parse every text once more to apply it.
    """
    return F.filter(F.array(parse(text)), is_object)


def key_path(*keys: str | int) -> str:
    """A Variant path such as ``$["P00000001"]["@history"][0]``."""
    parts = []
    for k in keys:
        parts.append(f"[{k}]" if isinstance(k, int) else '["' + k.replace('"', '\\"') + '"]')
    return "$" + "".join(parts)


def get(v: Column, *keys: str | int) -> Column:
    """The Variant under ``keys``; SQL NULL when a step is absent or of the wrong shape."""
    if not keys:
        return v
    return F.try_variant_get(v, key_path(*keys), "variant")


def is_object(v: Column) -> Column:
    """True for a JSON object, false otherwise (including SQL NULL)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_null(v: Column) -> Column:
    """True for a JSON ``null``; false for an absent value."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_object(v: Column) -> Column:
    """``map<string,variant>`` of a JSON object (keys ascending), NULL otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_list(v: Column) -> Column:
    """``array<variant>`` of a JSON array, NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_list(v: Column) -> Column:
    """True for a JSON array, false otherwise; its items are not read."""
    return F.try_variant_get(v, "$", "array<struct<>>").isNotNull()


def kind(v: Column) -> Column:
    """JSON type name of a value: object, array, string, number, boolean, null; NULL if absent."""
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(is_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(is_list(v), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_string(v: Column) -> Column:
    """True when the value is a JSON string (the schema of a scalar is one word)."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def text(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def scalar_text(v: Column) -> Column:
    """Strings as themselves and numbers or booleans as their JSON text; NULL otherwise."""
    k = kind(v)
    return F.when(k == "string", F.try_variant_get(v, "$", "string")).when(
        k.isin("number", "boolean"), F.to_json(v)
    )


def compact(v: Column) -> Column:
    """Compact JSON text of a value (keys ascending, non-ASCII unescaped)."""
    return F.to_json(v)


def without_keys(v: Column, keys: list[str]) -> Column:
    """Canonical JSON text of an object less ``keys``; other values as their JSON text."""
    kept = F.map_filter(as_object(v), lambda k, _: ~k.isin(keys))
    return F.coalesce(F.to_json(kept), F.to_json(v))


def has_repeats(arr: Column) -> Column:
    """True when an array holds two equal elements."""
    return F.size(F.array_distinct(arr)) < F.size(arr)


def let(value: Column, fn) -> Column:
    """Evaluates ``value`` once and passes it to ``fn`` as a lambda variable.

    Inside higher-order functions Spark does not share common subexpressions, so a value
    used several times would be recomputed each time; binding it through a one-element
    ``transform`` makes every use a variable lookup.
    """
    return F.get(F.transform(F.array(value), fn), 0)
