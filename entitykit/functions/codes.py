"""Check characters of unified social credit codes (GB 32100-2015) and organisation codes
(GB 11714-1997), as column expressions.

The weighted sums are unrolled into plain arithmetic over ``instr`` lookups, so the checks
compile into whole-stage generated code with no lambda or Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# credit-code alphabet; a character's value is its position
CREDIT_ALPHABET = "0123456789ABCDEFGHJKLMNPQRTUWXY"
# weights of the 17 body characters of a credit code
CREDIT_WEIGHTS = [1, 3, 9, 27, 19, 26, 16, 17, 20, 29, 25, 13, 8, 24, 10, 30, 28]
# organisation-code alphabet; a character's value is its position (A = 10 .. Z = 35)
ORG_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# weights of the 8 body characters of an organisation code
ORG_WEIGHTS = [3, 7, 9, 10, 5, 8, 4, 2]
# registration-authority and category prefixes a credit code may start with
CREDIT_PREFIXES = ["11", "12", "13", "19", "51", "52", "53", "59", "91", "92", "93", "Y1"]

CREDIT_PATTERN = r"^(" + "|".join(CREDIT_PREFIXES) + r")[0-9]{6}[A-Za-z0-9_]{10}$"
ORG_PATTERN = r"^[A-Za-z0-9_]{9}$"


def _in_alphabet(body: Column, alphabet: str, n: int) -> Column:
    return body.rlike("^[" + alphabet + "]{" + str(n) + "}$")


def _weighted_sum(body: Column, alphabet: str, weights: list[int]) -> Column:
    total = F.lit(0)
    for i, w in enumerate(weights):
        total = total + (F.instr(F.lit(alphabet), F.substring(body, i + 1, 1)) - 1) * w
    return total


def credit_check_char(body: Column) -> Column:
    """Check character of a 17-character body: ``alphabet[(31 - s mod 31) mod 31]``."""
    s = _weighted_sum(body, CREDIT_ALPHABET, CREDIT_WEIGHTS)
    idx = F.pmod(F.lit(31) - F.pmod(s, F.lit(31)), F.lit(31))
    return F.substring(F.lit(CREDIT_ALPHABET), idx + 1, 1)


def org_check_char(body: Column) -> Column:
    """Check character of an 8-character body: ``11 - s mod 11``, 10 as ``X``, 11 as ``0``."""
    s = _weighted_sum(body, ORG_ALPHABET, ORG_WEIGHTS)
    c = F.lit(11) - F.pmod(s, F.lit(11))
    return F.when(c == 11, F.lit("0")).when(c == 10, F.lit("X")).otherwise(c.cast("string"))


def credit_body_ok(body: Column) -> Column:
    return _in_alphabet(body, CREDIT_ALPHABET, 17)


def org_body_ok(body: Column) -> Column:
    return _in_alphabet(body, ORG_ALPHABET, 8)


def complete_credit(body: Column) -> Column:
    """Body plus check character, NULL when a body character is outside the alphabet."""
    return F.when(credit_body_ok(body), F.concat(body, credit_check_char(body)))


def complete_org(body: Column) -> Column:
    return F.when(org_body_ok(body), F.concat(body, org_check_char(body)))


def code_kind(raw: Column) -> Column:
    n = F.length(raw)
    return F.when(n == 18, F.lit("sc")).when(n == 9, F.lit("org"))


def audit_code(raw: Column) -> Column:
    """``valid``, or the first failed test: ``length``, ``pattern``, ``alphabet``, ``checksum``."""
    kind = code_kind(raw)
    sc = F.upper(raw)
    sc_body = F.substring(sc, 1, 17)
    org_body = F.substring(raw, 1, 8)
    return (
        F.when(kind.isNull(), F.lit("length"))
        .when(kind == "sc",
              F.when(~sc.rlike(CREDIT_PATTERN), F.lit("pattern"))
              .when(~credit_body_ok(sc_body), F.lit("alphabet"))
              .when(credit_check_char(sc_body) != F.substring(sc, 18, 1), F.lit("checksum"))
              .otherwise(F.lit("valid")))
        .otherwise(
            F.when(~raw.rlike(ORG_PATTERN), F.lit("pattern"))
            .when(~org_body_ok(org_body), F.lit("alphabet"))
            .when(org_check_char(org_body) != F.substring(raw, 9, 1), F.lit("checksum"))
            .otherwise(F.lit("valid"))
        )
    )
