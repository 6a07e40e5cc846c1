"""Column expressions for typing raw string fields.

All of them are built-in Spark expressions, so typing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every raw field.
TRIM_CHARS = " \t\r\n"


def clean(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF at both ends (plain ``trim`` keeps tabs)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(TRIM_CHARS))


def null_if_code(c: Column | str, code: str = "") -> Column:
    """Trimmed value, NULL when it equals the not-available ``code``.

    The empty string is always NULL as well.
    """
    v = clean(c)
    out = F.when(v != F.lit(""), v)
    if code != "":
        out = F.when(v != F.lit(code), out)
    return out


def to_long(c: Column | str, code: str = "") -> Column:
    """Integer field with an optional not-available code; unparsable is NULL."""
    return null_if_code(c, code).try_cast("bigint")


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal field; text that is not a plain number (``6,125``) is NULL."""
    return null_if_code(c).try_cast(f"decimal({precision},{scale})")


def in_range(c: Column, lo: int, hi: int) -> Column:
    """Value when inside ``[lo, hi]``, else NULL (bureau scores)."""
    return F.when(c.between(lo, hi), c)


def month_or_null(c: Column | str) -> Column:
    """``YYYYMM`` to the first of that month; anything else is NULL."""
    v = clean(c)
    return F.when(v.rlike(r"^[0-9]{6}$"), F.try_to_date(v, "yyyyMM"))


def month_strict(c: Column | str, what: str) -> Column:
    """``YYYYMM`` to the first of the month; any other value fails the job."""
    v = clean(c)
    parsed = F.when(v.rlike(r"^[0-9]{6}$"), F.try_to_date(v, "yyyyMM"))
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), F.coalesce(v, F.lit("NULL")), F.lit("'"))),
    ).otherwise(parsed).cast("date")


def term_bucket(term: Column) -> Column:
    """Loan term bucket; an unknown term falls into the longest bucket."""
    return (
        F.when(term <= 180, F.lit("TERM_15Y_OR_LESS"))
        .when(term <= 240, F.lit("TERM_16_20Y"))
        .otherwise(F.lit("TERM_OVER_20Y"))
    )


def md5_bucket(c: Column, buckets: int = 10) -> Column:
    """Deterministic bucket from the first 8 hex digits of the MD5 of ``c``."""
    return F.pmod(F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))
