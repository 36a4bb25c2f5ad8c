"""Exact decimal helpers.

Means and shares in the reports are rounded half-up. Averaging as doubles (or
rounding an already-rounded decimal quotient) can land on the wrong side of a
half for large groups, so these helpers divide integers exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(c: Column | str, scale: int) -> Column:
    """A decimal value as a whole number of 10^-scale units (exact)."""
    return (_col(c) * (10**scale)).cast("long")


def half_up_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 10) -> Column:
    """num / den rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are whole numbers; NULL when ``den`` is NULL or 0.
    The quotient of two integers is formed with integer arithmetic only:
    q = (2|num|·10^s + den) div (2·den).
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * 10**scale).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal({precision},{scale})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)


def half_up_mean(total_units: Column | str, count: Column | str, in_scale: int, out_scale: int,
                 precision: int = 10) -> Column:
    """Mean of values summed as 10^-in_scale units, rounded half-up to out_scale."""
    return half_up_ratio(total_units, _col(count).cast("long") * F.lit(10**in_scale), out_scale, precision)


def days_between(end: Column | str, start: Column | str) -> Column:
    """end − start in days; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))
