"""Small numeric helpers shared by the reports.

Everything here is a Column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round half away from zero to `digits` decimals.

    A tiny tolerance absorbs summation-order noise at exact halves (a mean that is
    2.345 on paper may arrive as 2.3449999999999998), and adding 0.0 turns a
    negative zero into a positive one.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    rounded = F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-6)) / F.lit(scale)
    return rounded + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def flag(condition: Column) -> Column:
    """1 when `condition` is true, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
