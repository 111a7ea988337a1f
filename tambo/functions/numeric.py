"""Exact statistics for fixed-point measures.

Decimal averages in Spark are already rounded to a few places before a second
rounding, and medians come back as doubles. These helpers keep the arithmetic
exact: ratios are rounded half up with integer arithmetic, medians are taken
over doubles and settled through an 8-place decimal before rounding, and the
Pearson correlation is null (not an error) when either side is constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column, denominator: Column, places: int, result_type: str) -> Column:
    """numerator / denominator rounded half up (away from zero) to ``places``.

    Both inputs must hold whole numbers (scale them to units first). The
    quotient is formed with exact remainders, so no intermediate rounding
    occurs. Null when the denominator is zero or null.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scale = F.lit(10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    top = two * F.abs(num) * scale + F.abs(den)
    bottom = two * F.abs(den)
    safe_bottom = F.when(bottom != 0, bottom)
    units = ((top - top % safe_bottom) / safe_bottom).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    return (signed / scale).cast(result_type)


def exact_mean(total: Column | str, count: Column | str, scale: int = 4, places: int = 4,
               result_type: str = "decimal(14,4)") -> Column:
    """Mean of a decimal column with ``scale`` places from its exact sum and row count."""
    units = _col(total) * F.lit(10**scale)
    den = _col(count) * F.lit(10**scale)
    return rounded_ratio(units, den, places, result_type)


def settle_double(value: Column | str, places: int, result_type: str) -> Column:
    """Round a double that stands for a short decimal, half up, without binary noise."""
    return F.round(_col(value).cast("decimal(30,8)"), places).cast(result_type)


def exact_median(col: Column | str) -> Column:
    """Exact interpolated median as a double (an aggregate expression)."""
    return F.median(_col(col).cast("double"))


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null (an aggregate).

    Null when fewer than two such rows exist or either side is constant.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
