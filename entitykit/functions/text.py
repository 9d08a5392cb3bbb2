"""Text rules: width folding, simplification, trimming, names, penalty texts, HTML, blanks.

All rules are built-in expressions (``translate``, ``regexp_replace``), so they stay inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitykit.functions.chinese import simplification_table

# Full-width forms U+FF01..U+FF5E fold to ASCII U+0021..U+007E; the ideographic space
# becomes a space and 。【】 become .[]; nothing else changes (、 stays, this is not NFKC).
_FULL = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　。【】"
_HALF = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " .[]"

# Unicode white space as Python's str.isspace() sees it: Java's Unicode \s plus \x1c-\x1f.
WS = r"(?U)[\s\x1c-\x1f]"


def fold_width(col: Column) -> Column:
    return F.translate(col, _FULL, _HALF)


def fold_and_simplify(col: Column) -> Column:
    """Folds width and simplifies characters in one pass; plain ASCII text is left as it is."""
    traditional, simplified = simplification_table()
    return F.when(F.octet_length(col) == F.char_length(col), col).otherwise(
        F.translate(col, _FULL + traditional, _HALF + simplified)
    )


def trim_unicode(col: Column) -> Column:
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def remove_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, rf"{WS}+", "")


def normalize_text(col: Column) -> Column:
    """The general text rule: fold width, simplify, trim Unicode white space."""
    return trim_unicode(fold_and_simplify(col))


def clean_company_name(col: Column) -> Column:
    """Company names: fold, simplify, full-width parentheses, no white space, no junk tail.

    Trailing asterisks are stripped, then trailing backticks.
    """
    s = F.translate(fold_and_simplify(col), "()", "（）")
    s = remove_whitespace(s)
    s = F.regexp_replace(s, r"\*+$", "")
    return F.regexp_replace(s, r"`+$", "")


def clean_penalty_text(col: Column) -> Column:
    """Penalty texts: fold, simplify, trim, drop all white space and literal ``\\r``/``\\n``."""
    s = remove_whitespace(trim_unicode(fold_and_simplify(col)))
    return F.replace(F.replace(s, F.lit("\\r"), F.lit("")), F.lit("\\n"), F.lit(""))


def strip_html(col: Column) -> Column:
    """Removes tags, keeps the text between them; entities are not decoded."""
    return F.regexp_replace(col, r"<[^>]+>", "")


def is_image_markup(col: Column) -> Column:
    """A value holding both ``img`` and ``src`` is image markup, not text."""
    return col.contains("img") & col.contains("src")


def starts_with_tag(col: Column) -> Column:
    return col.rlike(r"^</?\w+[^>]*>")


# Strings that mean "blank" inside listed member records.
MEMBER_BLANKS = ["None", "null"]


def is_blank_member_text(col: Column) -> Column:
    """Empty, all white space, ``None`` or ``null`` (case matters)."""
    return col.rlike(rf"^{WS}*$") | col.isin(MEMBER_BLANKS)
