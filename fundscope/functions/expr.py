"""Column expressions shared by the operators. All of them stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent. Text
# such as '1d', 'NaN', 'inf', '6 928 872' or 'n/a' does not match, so lenient
# parsing never accepts what a spreadsheet user would not call a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space at either end of a label, including the no-break space.
EDGE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c: str | Column) -> Column:
    """Trim white space, no-break spaces included, from both ends."""
    return F.regexp_replace(col_(c), EDGE_SPACE, "")


def clean_name(c: str | Column) -> Column:
    """Header or sheet name to a column name: trim, lower-case, inner spaces to '_'."""
    return F.regexp_replace(F.lower(strip_all(c)), r"[\s\u00A0]", "_")


def parse_double(c: str | Column) -> Column:
    """Text to a finite double, or null when it is not a plain number."""
    t = strip_all(c)
    return F.when(t.rlike(NUMBER_PATTERN), finite(t.try_cast("double")))


def parse_integral(c: str | Column) -> Column:
    """Text to an int when it reads as an integral number ('2015', '2015.0')."""
    d = parse_double(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < 2147483648.0), d.cast("int"))


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities)."""
    x = col_(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_finite(c: str | Column) -> Column:
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null, not an error, for constant input.

    Meant for pairwise-complete rows; fewer than two rows give null.
    """
    x, y = col_(x), col_(y)
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # Rounding can push |r| a hair past 1. least/greatest skip nulls, so the
    # clamp is applied only to a defined value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pct_change(c: Column, prev: Column) -> Column:
    """c / prev - 1, null when prev is 0 or either side is null; never infinite."""
    return finite(F.try_divide(c, prev) - F.lit(1.0))


def interpolated_quantile(c: str | Column, p: float) -> Column:
    """Exact quantile by linear interpolation at position p*(n-1) of the sorted values."""
    return F.percentile(col_(c), F.lit(p))


def resolve_column(columns, candidates, ignore_case: bool = False) -> str | None:
    """The first candidate present among ``columns`` (exact, or any letter case), else None."""
    cols = list(columns)
    for cand in candidates:
        if cand in cols:
            return cand
        if ignore_case:
            for c in cols:
                if c.lower() == cand.lower():
                    return c
    return None
