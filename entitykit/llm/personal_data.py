"""Finds and redacts personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (card check digit, address parts, digit counts) find the
sure spans.  Looser generators then propose further spans, overlapping the sure ones.
Boosted trees score those by their format and context: they are learned from the corpus,
with proposals that cover a sure span as positive examples and proposals that break a rule
as negative ones.  A proposal is added if its score passes a threshold calibrated to
``PRECISION`` on these examples.

Everything that touches a text is a built-in column expression.  Only the counts of the
distinct feature combinations, a few thousand at most by construction, are collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A run of characters that may start a match is entered only at its first character or where
# the last match ended.  That changes no match and keeps very long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+"
    r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)++",
    "card": r"[0-9]{4}(?:[ ./_-]{0,3}[0-9]{3,6}){3,4}",
    "phone": r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}",
}
MARKS = {"email": r"@|\(at\)|\[at\]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
CUES = r"(?i)(?:call|tel|phone|fax|mobile|mail|contact|reach|write|card|visa|pay)[^a-z]*(?:[a-z]+[^a-z]+)?$"
CONTEXT = 32

FEATURES = ("kind", "digits", "luhn", "touches", "parens", "separators", "spaces", "plus", "cue")
ROUNDS = 16
RATE = 0.4
PRECISION = 0.95

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_SPAN = "struct<start:int,end:int,found:string>"
_RUN = 256

# a tree: (feature, highest value on the left, left, right), or a leaf's value
Tree = tuple | float


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, in order, as ``(start, end, found)`` in code points.

    Spans are gathered in runs of ``_RUN`` so that many matches in a text stay cheap.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda m, g: F.struct(m.alias("m"), g.alias("g")))
    start = F.struct(
        F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{_SPAN}>>)").alias("runs"),
        F.expr(f"cast(array() as array<{_SPAN}>)").alias("last"),
    )

    def add(acc: Column, step: Column) -> Column:
        begin = acc["at"] + step["g"]
        end = begin + F.char_length(step["m"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), step["m"].alias("found")))
        full = F.size(acc["last"]) >= _RUN
        return F.when(step["m"].isNull(), acc).otherwise(F.struct(
            end.alias("at"),
            F.when(full, F.concat(acc["runs"], F.array(acc["last"]))).otherwise(acc["runs"]).alias("runs"),
            F.when(full, span).otherwise(F.concat(acc["last"], span)).alias("last"),
        ))

    return F.aggregate(steps, start, add, lambda acc: F.flatten(F.concat(acc["runs"], F.array(acc["last"]))))


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a string of digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit >= 5, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return (F.length(digits) > 0) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def _holds(kind: str, found: Column) -> Column:
    """The check that a match of the strict pattern must pass."""
    count = F.length(digits_of(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": count.between(16, 19) & passes_luhn(digits_of(found)),
        "phone": count.between(8, 15),
    }[kind]


def _nothing() -> Column:
    return F.expr(f"cast(array() as array<{_SPAN}>)")


def sure_spans(text: Column, kind: str) -> Column:
    """The spans of one kind that match its strict pattern and pass its check."""
    return F.when(text.rlike(MARKS[kind]), F.filter(located(text, PATTERNS[kind]), lambda s: _holds(kind, s["found"]))).otherwise(_nothing())


def _described(text: Column, kind: str) -> Column:
    """Proposed spans of one kind with their features."""
    def describe(span: Column) -> Column:
        found, digits = span["found"], digits_of(span["found"])
        first = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, first + 1, span["start"] - first)
        after = F.substring(text, span["end"] + 1, F.lit(1))
        flag = lambda c: c.cast("int")
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
            F.least(F.length(digits), F.lit(20)).alias("digits"), flag(passes_luhn(digits)).alias("luhn"),
            flag(before.rlike(r"[\p{L}0-9_=/#\"-]$") | after.rlike(r"^[\p{L}0-9_=/\"-]")).alias("touches"),
            flag(found.rlike(r"[(\[]")).alias("parens"),
            F.least(F.length(F.regexp_replace(found, "[^._/@-]", "")), F.lit(4)).alias("separators"),
            F.least(F.length(F.regexp_replace(found, "[^ ]", "")), F.lit(4)).alias("spaces"),
            flag(found.startswith("+") | before.endswith("+")).alias("plus"), flag(before.rlike(CUES)).alias("cue"),
        )

    none = F.transform(_nothing(), describe)
    return F.when(text.rlike(MARKS[kind]), F.transform(located(text, PROPOSALS[kind]), describe)).otherwise(none)


def _of_kind(spans: str, kind: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_sure``, an array of sure spans per kind, and ``_proposed`` spans with features.

    Column names that start with an underscore are the operator's own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{kind}": sure_spans(whole, kind) for kind in KINDS})
    sure = F.concat(*(_of_kind(f"_{kind}", F.lit(i)) for i, kind in enumerate(KINDS)))
    return found.withColumn("_sure", sure).drop(*(f"_{kind}" for kind in KINDS)).withColumn(
        "_proposed", F.concat(*(_described(whole, kind) for kind in PROPOSALS))
    )


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def example_counts(found: DataFrame) -> list[tuple[tuple[int, ...], int, int]]:
    """``(features, label, count)`` of the proposals whose label the rules decide.

    A proposal that covers a sure span of its kind is positive.  One that touches further
    letters or digits, or has the length of a card number but a wrong check digit, is
    negative.  The rest are no examples.
    """
    one = found.where(F.size("_proposed") > 0).select("_sure", F.explode("_proposed").alias("p"))
    positive = F.exists("_sure", lambda s: (s["kind"] == F.col("p.kind")) & _overlap(s, F.col("p")))
    negative = (F.col("p.touches") == 1) | ((F.col("p.digits") >= 16) & (F.col("p.luhn") == 0))
    label = F.when(positive, 1).when(negative, 0)
    rows = one.select(*(F.col(f"p.{f}").alias(f) for f in FEATURES), label.alias("label")).where("label is not null")
    return [
        (tuple(r[f] for f in FEATURES), r["label"], r["count"])
        for r in rows.groupBy(*FEATURES, "label").count().orderBy(*FEATURES, "label").collect()
    ]


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> Tree:
    gain = lambda s, b: s * s / (b + 1)
    best = (1e-6, None)
    for f in range(x.shape[1] if depth else 0):
        for at in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= at
            got = gain(slope[left].sum(), bend[left].sum()) + gain(slope[~left].sum(), bend[~left].sum()) - gain(slope.sum(), bend.sum())
            if got > best[0]:
                best = (got, (f, int(at), left))
    if best[1] is None:
        return float(RATE * slope.sum() / (bend.sum() + 1))
    f, at, left = best[1]
    return f, at, _grow(x[left], slope[left], bend[left], depth - 1), _grow(x[~left], slope[~left], bend[~left], depth - 1)


def _value(tree: Tree, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def fit(examples: list[tuple[tuple[int, ...], int, int]]) -> tuple[list[Tree], float]:
    """Boosted trees of depth 3 and the lowest score whose examples reach ``PRECISION``.

    The threshold is never below even odds.  Without enough positive examples to show that precision, the threshold is infinite.
    """
    if not any(label for _, label, _ in examples):
        return [], float("inf")
    x = np.array([e[0] for e in examples])
    y, n = (np.array([e[i] for e in examples], dtype=float) for i in (1, 2))
    score, trees = np.zeros(len(x)), []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-score))
        trees.append(_grow(x, n * (y - p), n * p * (1 - p), 3))
        score += [_value(trees[-1], row) for row in x]
    threshold = float("inf")
    for at in np.unique(score)[::-1]:
        chosen = score >= at
        if at < 0 or (n * y)[chosen].sum() < PRECISION * (n[chosen].sum() + 1):
            break
        threshold = float(at)
    return trees, threshold


def _score(trees: list[Tree], span: Column) -> Column:
    def column(tree: Tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(tree)
        f, at, left, right = tree
        return F.when(span[FEATURES[f]] <= at, column(left)).otherwise(column(right))

    total = F.lit(0.0)
    for tree in trees:
        total = total + column(tree)
    return total


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_sure`` and ``_spans``: arrays of ``(kind, start, end)``, sorted.

    ``kind`` is a position in ``KINDS``; ``_spans`` holds the sure spans and the added ones,
    which overlap no sure span.  A null text is an empty one and has no spans.
    """
    found = with_spans(docs, text)
    trees, threshold = fit(example_counts(found.select("_sure", "_proposed")))
    if threshold == float("inf"):
        return found.withColumn("_spans", F.col("_sure")).drop("_proposed")
    added = F.filter(
        "_proposed",
        lambda p: (_score(trees, p) >= threshold - 1e-9) & ~F.exists("_sure", lambda s: _overlap(s, p)),
    )
    plain = F.transform(added, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.withColumn("_spans", F.array_sort(F.concat("_sure", plain))).drop("_proposed")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Other columns, and texts without
    personal data, stay as they are; null texts stay null.
    """
    # other columns get plain names meanwhile, so that none of theirs can clash with the spans
    names_kept = docs.columns
    docs = docs.toDF(*("text" if c == text else f"kept{i}" for i, c in enumerate(names_kept)))
    text = "text"
    found = find(docs, text).withColumn(
        "_spans", F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def add(acc: Column, span: Column) -> Column:
        kept = F.substring(F.col(text), acc["at"] + 1, span["start"] - acc["at"])
        return F.when(span["start"] < acc["at"], F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(acc["parts"], F.array(kept, F.get(names, span["kind"]))).alias("parts"))
        )

    finish = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col(text), acc["at"] + 1, F.char_length(F.col(text))))
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, add, finish)).otherwise(F.col(text))
    return found.withColumn(text, clean).select(docs.columns).toDF(*names_kept)


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: sure spans counted by kind and digested, and all spans."""
    found = find(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *(_count("_sure", i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_listed("_sure"), 256).alias("base_sha256"), _listed("_spans").alias("spans"),
    )
