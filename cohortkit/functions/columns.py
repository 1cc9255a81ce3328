"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten-year bands up to 69; everything else (70 and over, negative ages for
# future birth years, unknown birth years) is the open top band.
BAND_WIDTH = 10
TOP_BAND_START = 70


def age_in_year(year_of_birth: Column, as_of_year: int) -> Column:
    """Age reached in ``as_of_year``; NULL for an unknown birth year."""
    return (F.lit(as_of_year) - year_of_birth).cast("int")


def band_labels(width: int = BAND_WIDTH, top: int = TOP_BAND_START) -> list[str]:
    """Labels in order: '0-9', '10-19', ..., '60-69', '70+'."""
    return [f"{lo}-{lo + width - 1}" for lo in range(0, top, width)] + [f"{top}+"]


def age_band(age: Column, width: int = BAND_WIDTH, top: int = TOP_BAND_START,
             unknown_label: str | None = None) -> Column:
    """Band label of an age; ages outside the closed bands fall in the top band.

    With ``unknown_label``, missing and negative ages get that label instead.
    """
    expr = None
    for lo in range(0, top, width):
        cond = age.between(lo, lo + width - 1)
        label = F.lit(f"{lo}-{lo + width - 1}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if unknown_label is not None:
        expr = expr.when(age.isNull() | (age < 0), F.lit(unknown_label))
    return expr.otherwise(F.lit(f"{top}+"))


def band_lower_bound(label: Column) -> Column:
    """Numeric lower bound of a band label ('10-19' -> 10, '70+' -> 70)."""
    return F.regexp_extract(label, r"^(\d+)", 1).cast("int")


def contains_any(text: Column, keywords: Iterable[str], case_sensitive: bool = False) -> Column:
    """True when ``text`` contains any keyword as a substring; NULL text never matches.

    Without word boundaries: 'non-zentrolix' and negated mentions match.
    """
    words = list(keywords)
    if not words:
        return F.lit(False)
    subject = text if case_sensitive else F.lower(text)
    tests = [subject.contains(w if case_sensitive else w.lower()) for w in words]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def count_occurrences(text: Column, keyword: Column) -> Column:
    """Non-overlapping occurrences of ``keyword`` in ``text``, counted from the left.

    ``replace`` removes non-overlapping matches left to right, so the length
    difference divided by the keyword length is the count.
    """
    removed = F.length(text) - F.length(F.replace(text, keyword, F.lit("")))
    return (removed / F.length(keyword)).cast("long")


def sample_key(seed: int, key: Column) -> Column:
    """Reproducible random rank: lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def exact_percent(count: Column, total: Column, factor: int | Column = 1) -> Column:
    """``100 * factor * count / total`` rounded half up to decimal(5,2); NULL if total is NULL.

    Integer arithmetic gives exact rounding: hundredths of a percent are
    floor((20000 * n + t) / (2 * t)) for n = factor * count.
    """
    n = count.cast("long") * (factor if isinstance(factor, Column) else F.lit(factor))
    t = total.cast("long")
    hundredths = F.floor((F.lit(20000) * n + t) / (F.lit(2) * t))
    cents = F.when(t.isNotNull() & (t > 0), hundredths)
    return (cents.cast("decimal(9,0)") / F.lit(100)).cast("decimal(5,2)")
