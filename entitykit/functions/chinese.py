"""Traditional-to-simplified Chinese, one character at a time.

The character table is derived, not stored: ICU4J ships with Spark, and its
``Traditional-Simplified`` transliterator (built from the Unihan simplified variants) is
applied on the driver's JVM to every code point of the CJK blocks, each on its own.  A
pair is kept when it maps one character to a different single character.  Characters
whose target is itself converted are left alone, which keeps the conversion idempotent.
The table is built once per driver process and used through Spark's ``translate``, so
executors need nothing beyond the expression.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ideographs of the basic plane, compatibility ideographs, and both ideographic planes
CJK_BLOCKS = [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def _table_from_icu(_: int) -> tuple[str, str]:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("an active Spark session is needed to build the character table")
    jvm = spark.sparkContext._jvm
    translit = jvm.com.ibm.icu.text.Transliterator.getInstance("Traditional-Simplified")
    chars = [chr(c) for lo, hi in CJK_BLOCKS for c in range(lo, hi + 1)]
    converted = translit.transliterate("\n".join(chars)).split("\n")
    pairs = {a: b for a, b in zip(chars, converted) if len(b) == 1 and a != b}
    stable = {a: b for a, b in pairs.items() if b not in pairs}
    src = "".join(stable)
    return src, "".join(stable[c] for c in src)


def simplification_table() -> tuple[str, str]:
    """(traditional characters, simplified characters), position by position."""
    return _table_from_icu(0)


def simplify(col: Column) -> Column:
    """Replaces each traditional character by its simplified form; length is kept."""
    src, dst = simplification_table()
    return F.translate(col, src, dst)
