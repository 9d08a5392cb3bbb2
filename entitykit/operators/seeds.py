"""Credit-code seeds: the rotation schedule, priority reversal, candidate expansion and the
lookup request messages.
"""

from __future__ import annotations

import datetime as dt
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitykit.functions import codes as K

# the rotation epoch: day 0 of every rotation period
ROTATION_EPOCH = "2020-06-01"
# rotation families and their periods in days; group "A" is due every day
ROTATION_PERIODS = {"B": 7, "C": 14, "D": 60}
# the pivot that reverses a priority rank
RANK_PIVOT = 4936
# request message constants
REQUEST_SITE = "gsxt"
REQUEST_TASK = "creditcode_company"
# the longest suffix a seed prefix is padded with (prefixes of 3 to 6 characters)
MIN_PREFIX, MAX_PREFIX, BODY_LENGTH = 3, 6, 8
CODES_PER_TASK = 1_000_000


def due_groups(as_of: Column) -> Column:
    """The groups due on ``as_of``: ``B``, ``C`` and ``D`` followed by that day's slot."""
    n = F.datediff(as_of, F.lit(ROTATION_EPOCH).cast("date"))
    return F.array(
        *[
            F.concat(F.lit(fam), (F.pmod(n - 1, F.lit(p)) + 1).cast("string"))
            for fam, p in ROTATION_PERIODS.items()
        ]
    )


def due_rows(seeds: DataFrame, as_of: str | dt.date, group_col: str = "grp") -> DataFrame:
    """Rows of a table split into 1, 7, 14 and 60 day rotations that are due on ``as_of``.

    A group containing ``A`` is always due; ``B<k>``, ``C<k>`` and ``D<k>`` are due when
    ``k`` is the day's slot in their period.  Null or other groups are never due.
    """
    day = F.lit(str(as_of)).cast("date")
    g = F.col(group_col)
    due = g.contains("A") | F.array_contains(due_groups(day), g)
    return seeds.where(F.coalesce(due, F.lit(False)))


def reverse_rank(df: DataFrame, col: str = "rank", pivot: int = RANK_PIVOT) -> DataFrame:
    """Reverses a priority order: each rank becomes ``pivot - rank``."""
    return df.withColumn(col, (F.lit(pivot) - F.col(col)).cast("int"))


def _suffix_alphabet() -> str:
    """Suffix characters that can appear in a credit code body, in 0-9, A-Z order."""
    return "".join(c for c in K.ORG_ALPHABET if c in K.CREDIT_ALPHABET)


# how many of the heaviest regions are looked up every day, and how many share a day of the longer rotations
DAILY_REGIONS, REGIONS_PER_DAY = 20, 30


def rotation_group(rank: Column) -> Column:
    """The rotation group of a seed: the heavier its region, the more often it is due.

    After the daily ones, ``REGIONS_PER_DAY`` ranks each go to the days of the 7-day and then
    of the 14-day rotation; all further ones take turns in the 60-day rotation.
    """
    expr, first = F.when(rank <= DAILY_REGIONS, F.lit("A1")), DAILY_REGIONS
    for family, days in list(ROTATION_PERIODS.items())[:-1]:
        slot = F.floor((rank - first - 1) / REGIONS_PER_DAY) + 1
        first += days * REGIONS_PER_DAY
        expr = expr.when(rank <= first, F.concat(F.lit(family), slot.cast("string")))
    family, days = list(ROTATION_PERIODS.items())[-1]
    return expr.otherwise(F.concat(F.lit(family), (F.pmod(rank - first - 1, F.lit(days)) + 1).cast("string")))


def seeds_of_companies(companies: DataFrame) -> DataFrame:
    """One seed per region of ``companies (code, founded)``, in the form of the seed table.

    ``weight`` counts the region's distinct codes, and ``prefix`` comes from the code of its most
    recently founded company, since new codes are close to the latest ones.  Only company codes (``91``)
    count.  A region is six digits, so the ranking sorts a million rows at most.
    """
    known = companies.where(F.col("code").startswith("91"))
    regions = known.groupBy(F.substring("code", 3, 6).alias("region")).agg(
        F.countDistinct("code").alias("weight"),
        F.max(F.struct("founded", F.substring("code", 9, MAX_PREFIX).alias("prefix"))).alias("latest"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("weight"), "region"))
    return regions.select("region", F.col("latest.prefix").alias("prefix"), "weight", rank.alias("rank")).withColumn(
        "grp", rotation_group(F.col("rank"))
    )


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _char_value(ch: Column, alphabet: str) -> Column:
    return F.instr(F.lit(alphabet), ch) - 1


def expansion_tasks(seeds: DataFrame) -> int | None:
    """How many tasks the codes of some seeds need at ``CODES_PER_TASK`` each; unknown on a stream.

    Seeds are few and small, so Spark would otherwise give them to few tasks, however many codes
    they expand to.
    """
    if seeds.isStreaming:
        return None
    sizes = {n: comb(len(_suffix_alphabet()) + BODY_LENGTH - n - 1, BODY_LENGTH - n) for n in range(MIN_PREFIX, MAX_PREFIX + 1)}
    codes = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.length("prefix"))
    rows = seeds.select("region", "prefix").where(F.length("prefix").between(MIN_PREFIX, MAX_PREFIX)).distinct()
    total = rows.agg(F.sum(codes.cast("long"))).first()[0] or 0
    return max(seeds.sparkSession.sparkContext.defaultParallelism, -(-total // CODES_PER_TASK))


def expand_candidates(seeds: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every checksum-valid credit code a ``(region, prefix)`` seed can produce.

    A prefix of 3 to 6 characters is padded to an 8-character organisation body with each
    multiset of ``8 - len`` characters, written in alphabet order; the body gets its
    organisation check character, then ``91`` + region + organisation code gets the
    credit check character.  Codes whose first 17 characters leave the credit alphabet
    (a lower-case or ``O`` prefix, say) drop.

    The multisets are generated in place by chained ``explode`` of non-decreasing index
    sequences, so a seed expands inside tasks of its own with no join and nothing
    broadcast.  Suffix characters that can never appear in a credit code (I, O, S, V, Z)
    are not generated, since their codes would drop.  Both weighted sums are carried
    along: the seed's part once per seed, then one term per suffix character.  After the
    first character the rows are spread by hash, so a short prefix with hundreds of
    thousands of codes is expanded by many tasks: ``tasks``, or as many as ``expansion_tasks`` finds.
    """
    tasks = tasks or expansion_tasks(seeds)
    alphabet = _suffix_alphabet()
    last = len(alphabet) - 1
    max_k = BODY_LENGTH - MIN_PREFIX
    org_values = [K.ORG_ALPHABET.index(c) for c in alphabet]
    credit_values = [K.CREDIT_ALPHABET.index(c) for c in alphabet]
    w_org = _lit_array(K.ORG_WEIGHTS)
    w_credit = _lit_array(K.CREDIT_WEIGHTS)
    head_ok = F.concat(F.lit("91"), F.col("region"), F.col("prefix")).rlike("^[" + K.CREDIT_ALPHABET + "]+$")
    base = (
        seeds.select("region", "prefix")
        .where(F.length("prefix").between(MIN_PREFIX, MAX_PREFIX) & (F.length("region") == 6) & head_ok)
        .distinct()
        .withColumn("_p", F.length("prefix"))
    )
    org_sum = F.lit(0)
    credit_sum = F.lit(0)
    head = F.concat(F.lit("91"), F.col("region"))
    for i in range(8):
        credit_sum = credit_sum + _char_value(F.substring(head, i + 1, 1), K.CREDIT_ALPHABET) * K.CREDIT_WEIGHTS[i]
    for i in range(MAX_PREFIX):
        inside = F.col("_p") > i
        ch = F.substring(F.col("prefix"), i + 1, 1)
        org_sum = org_sum + F.when(inside, _char_value(ch, K.ORG_ALPHABET) * K.ORG_WEIGHTS[i]).otherwise(0)
        credit_sum = credit_sum + F.when(inside, _char_value(ch, K.CREDIT_ALPHABET) * K.CREDIT_WEIGHTS[8 + i]).otherwise(0)
    df = base.select(
        "region", "prefix", "_p", F.lit(0).alias("_prev"), F.lit("").alias("_suffix"),
        org_sum.alias("_org"), credit_sum.alias("_credit"),
    )
    vo, vc = _lit_array(org_values), _lit_array(credit_values)
    for level in range(1, max_k + 1):
        active = F.col("_p") + level <= BODY_LENGTH
        df = df.withColumn(
            "_d", F.explode(F.when(active, F.sequence(F.col("_prev"), F.lit(last))).otherwise(F.array(F.lit(-1))))
        )
        step = F.col("_d") >= 0
        pos = F.col("_p") + level
        df = df.select(
            "region", "prefix", "_p",
            F.when(step, F.col("_d")).otherwise(F.col("_prev")).alias("_prev"),
            F.when(step, F.concat(F.col("_suffix"), F.substring(F.lit(alphabet), F.col("_d") + 1, 1)))
            .otherwise(F.col("_suffix")).alias("_suffix"),
            F.when(step, F.col("_org") + F.element_at(vo, F.col("_d") + 1) * F.element_at(w_org, pos))
            .otherwise(F.col("_org")).alias("_org"),
            F.when(step, F.col("_credit") + F.element_at(vc, F.col("_d") + 1) * F.element_at(w_credit, pos + 8))
            .otherwise(F.col("_credit")).alias("_credit"),
        )
        if level == 1:
            df = df.repartition(*([tasks] if tasks else []), "region", "prefix", "_prev")
    c = F.lit(11) - F.pmod(F.col("_org"), F.lit(11))
    org_check = F.when(c == 11, F.lit("0")).when(c == 10, F.lit("X")).otherwise(c.cast("string"))
    with_org = df.select("region", "prefix", "_suffix", "_credit", org_check.alias("_oc"))
    total = F.col("_credit") + _char_value(F.col("_oc"), K.CREDIT_ALPHABET) * K.CREDIT_WEIGHTS[16]
    check = F.substring(F.lit(K.CREDIT_ALPHABET), F.pmod(F.lit(31) - F.pmod(total, F.lit(31)), F.lit(31)) + 1, 1)
    fast = with_org.select(
        "region", "prefix",
        F.concat(F.lit("91"), F.col("region"), F.col("prefix"), F.col("_suffix"), F.col("_oc"), check).alias("code"),
    )
    return fast.unionByName(_expand_odd_regions(seeds))


def _expand_odd_regions(seeds: DataFrame) -> DataFrame:
    """The same expansion, computed code by code, for seeds whose region is not six characters."""
    alphabet = _suffix_alphabet()
    last = len(alphabet) - 1
    max_k = BODY_LENGTH - MIN_PREFIX
    base = (
        seeds.select("region", "prefix")
        .where(F.length("prefix").between(MIN_PREFIX, MAX_PREFIX) & (F.length("region") != 6))
        .distinct()
        .withColumn("_k", BODY_LENGTH - F.length("prefix"))
    )
    df = base.withColumn("_prev", F.lit(0)).withColumn("_suffix", F.lit(""))
    for level in range(1, max_k + 1):
        active = F.col("_k") >= level
        df = df.withColumn(
            "_d", F.explode(F.when(active, F.sequence(F.col("_prev"), F.lit(last))).otherwise(F.array(F.lit(-1))))
        )
        df = df.select(
            "region", "prefix", "_k",
            F.when(F.col("_d") >= 0, F.col("_d")).otherwise(F.col("_prev")).alias("_prev"),
            F.when(F.col("_d") >= 0, F.concat(F.col("_suffix"), F.substring(F.lit(alphabet), F.col("_d") + 1, 1)))
            .otherwise(F.col("_suffix")).alias("_suffix"),
        )
    body = F.concat(F.col("prefix"), F.col("_suffix"))
    org = F.concat(body, K.org_check_char(body))
    full = F.concat(F.lit("91"), F.col("region"), org)
    first17 = F.substring(F.col("_full"), 1, 17)
    return (
        df.select("region", "prefix", full.alias("_full"))
        .where(K.credit_body_ok(first17))
        .select("region", "prefix", F.concat(F.col("_full"), K.credit_check_char(first17)).alias("code"))
    )


def request_messages(
    codes: DataFrame, run_at: str | Column, user: str, code_col: str = "code", tasks: int | None = None
) -> DataFrame:
    """One lookup request per distinct code, all stamped with one run timestamp.

    Codes that hardly repeat are best dealt over ``tasks`` before repeats are looked for, since a
    task would else hold all codes that it makes.
    On a stream, the current time as ``run_at`` stamps each micro-batch.
    """
    stamp = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp_ntz")
    time_text = F.date_format(stamp, "yyyy-MM-dd HH:mm:ss")
    queries = codes.select(F.col(code_col).alias("query"))
    if tasks:
        queries = queries.repartition(tasks, "query")
    msgs = queries.distinct().select(
        "query",
        F.lit(REQUEST_SITE).alias("site"),
        time_text.alias("time"),
        F.lit(user).alias("user"),
        F.lit(REQUEST_TASK).alias("taskname"),
    )
    return msgs.withColumn("value", F.to_json(F.struct("query", "site", "time", "user", "taskname")))
