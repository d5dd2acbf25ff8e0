"""Column builders for cleaning filings: flags, years, codes and bins.

All of these are plain Catalyst expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = list(string.ascii_uppercase)

# Right-closed volunteer bands used as strata: (0,10], (10,50], (50,100], (100,5000], above 5000.
VOLUNTEER_BAND_EDGES = [0, 10, 50, 100, 5000]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy_flag(c: str | Column) -> Column:
    """Checkbox text read as true when present and non-empty (so 'false' is true); null is false."""
    c = col(c)
    return F.coalesce(c.isNotNull() & (c != F.lit("")), F.lit(False))


def equals_flag(c: str | Column, token: str) -> Column:
    """1 on an exact, case-sensitive match with ``token``, else 0 (nulls included)."""
    return col(c).eqNullSafe(F.lit(token)).cast("int")


def null_flag(c: str | Column) -> Column:
    return col(c).isNull().cast("int")


def nonzero(c: str | Column) -> Column:
    """Null read as 0, truncated to an integer, then compared with 0; negatives count as non-zero."""
    return F.coalesce(col(c).cast("long"), F.lit(0)) != 0


def repair_year(c: str | Column, fallback: str | Column, max_year: int = 2018) -> Column:
    """A null, zero or future year becomes the fallback (the tax year)."""
    c = col(c)
    return F.when(c.isNull() | (c == 0) | (c > max_year), col(fallback)).otherwise(c)


def age_from_year(c: str | Column, fallback: str | Column, as_of: int = 2018) -> Column:
    """``as_of`` minus the year, using the fallback year when the year is null or 0."""
    c = col(c)
    return F.lit(as_of) - F.when(c.isNull() | (c == 0), col(fallback)).otherwise(c)


def cap_age(c: str | Column, fallback: str | Column, limit: int = 800, as_of: int = 2020) -> Column:
    """An age over ``limit`` becomes ``as_of`` minus the fallback (tax) year."""
    c = col(c)
    return F.when(c > limit, F.lit(as_of) - col(fallback)).otherwise(c)


def major_group(c: str | Column, unknown: str = "Z", letters_only: bool = False) -> Column:
    """Upper-cased first character of an activity code; ``unknown`` when missing.

    With ``letters_only`` a code starting with anything but A-Z also maps to ``unknown``.
    """
    first = F.upper(F.substring(col(c), 1, 1))
    if letters_only:
        first = F.when(first.rlike("^[A-Z]$"), first)
    return F.coalesce(F.when(first != F.lit(""), first), F.lit(unknown))


def one_hot_codes(c: str | Column, prefix: str = "code_", unknown: str = "Z") -> list[Column]:
    """Indicators ``code_A`` .. ``code_Z``; ``code_Z`` also marks a missing or non-letter code."""
    g = major_group(c, unknown, letters_only=True)
    return [(g == F.lit(letter)).cast("int").alias(f"{prefix}{letter}") for letter in LETTERS]


def volunteer_band(c: str | Column, edges: list[int] = VOLUNTEER_BAND_EDGES) -> Column:
    """Right-closed bins: (e0,e1] -> 1, ..., above the last edge -> len(edges); at or below e0 -> null."""
    c = col(c)
    expr = F.when(c > edges[-1], F.lit(len(edges)))
    for i in range(len(edges) - 1, 0, -1):
        expr = F.when((c > edges[i - 1]) & (c <= edges[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(col(c), scale)
