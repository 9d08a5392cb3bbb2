"""Rule tables: field aliases, property kinds and vocabularies.

Rules are data.  They arrive as small tables and are folded into literal expressions.
They are read anew for every run, so a changed rule takes effect at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_rules(field_aliases: DataFrame) -> DataFrame:
    """One property per raw field name; an alias defined twice takes its later line.

    Aliases compare exactly, so ``entType`` and ``EntType`` stay apart.
    """
    return field_aliases.groupBy("alias").agg(F.max_by("prop", "line_no").alias("prop"))


def alias_map(field_aliases: DataFrame) -> dict[str, str]:
    return {r["alias"]: r["prop"] for r in alias_rules(field_aliases).collect()}


def checked_properties(field_aliases: DataFrame) -> list[str]:
    """The properties the admission checks look at: every alias target."""
    return sorted({r["prop"] for r in field_aliases.select("prop").distinct().collect()})


def props_of_kind(prop_kinds: DataFrame, kind: str) -> list[str]:
    return sorted(r["prop"] for r in prop_kinds.where(F.col("kind") == kind).collect())


def vocabulary(prop_vocab: DataFrame) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for r in prop_vocab.distinct().collect():
        out.setdefault(r["prop"], []).append(r["value"])
    return {k: sorted(v) for k, v in out.items()}
