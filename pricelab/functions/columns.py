"""Scalar column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekend(date_col: str | Column) -> Column:
    """True for Saturday or Sunday (``dayofweek``: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(col_of(date_col)).isin(1, 7)


def log10_positive(c: str | Column) -> Column:
    """Base-10 logarithm, NULL for NULL or non-positive input."""
    x = col_of(c)
    return F.when(x > 0, F.log10(x.cast("double")))


def inverse_log(c: str | Column, base: float = 10.0) -> Column:
    """Take a log-scale value back to its original scale (``base ** c``)."""
    x = col_of(c)
    if base == math.e:
        return F.exp(x)
    return F.pow(F.lit(float(base)), x)


def year_bounds(date_col: str | Column, after: int | None = None,
                before: int | None = None) -> Column:
    """Keep years strictly after ``after`` and strictly before ``before``.

    Expressed as a date range rather than ``year(date) > n`` so that the
    bound reaches the Parquet scan as a pushed filter.
    """
    d = col_of(date_col)
    cond = F.lit(True)
    if after is not None:
        cond = cond & (d >= F.lit(f"{after + 1:04d}-01-01").cast("date"))
    if before is not None:
        cond = cond & (d < F.lit(f"{before:04d}-01-01").cast("date"))
    return cond


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL, never an error, for fewer than two
    pairs or a constant side. Pairs with a NULL are skipped."""
    xx, yy = col_of(x), col_of(y)
    sxx = F.regr_sxx(yy, xx)
    syy = F.regr_syy(yy, xx)
    sxy = F.regr_sxy(yy, xx)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(yy, xx) >= 2) & (sxx > 0) & (syy > 0), sxy / denom)


def sample_covariance(x: str | Column, y: str | Column) -> Column:
    """Sample covariance (divisor n - 1); NULL for fewer than two pairs."""
    xx, yy = col_of(x), col_of(y)
    n = F.regr_count(yy, xx)
    return F.when(n >= 2, F.regr_sxy(yy, xx) / (n - 1))


def sample_stddev(c: str | Column) -> Column:
    """Sample standard deviation, NULL (not an error) for fewer than two values."""
    x = col_of(c).cast("double")
    return F.when(F.count(x) >= 2, F.stddev_samp(x))
