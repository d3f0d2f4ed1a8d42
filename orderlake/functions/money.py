"""Money arithmetic.

* Line totals are rounded the way a binary double rounds half-to-even at two
  places: ``rint(x * 100) / 100`` (1.015 gives 1.01, 0.545 gives 0.55).
* Sums of money are exact: amounts are summed as ``DECIMAL(38, 6)`` and the
  result is turned back into a double, so a sum does not depend on the order
  in which partitions are combined.
* Ratios of counts are rounded half away from zero on the exact fraction,
  using integer arithmetic only (1/8 gives 0.13).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for summing money.
MONEY_SUM_TYPE = "decimal(38,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """Quantity times unit price as a double; null if either is null."""
    return _col(qty).cast("double") * _col(price).cast("double")


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places half-to-even on its binary value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def order_total(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """The recomputed line total: ``qty * unit_price`` rounded to cents."""
    return round_half_even_2(line_amount(qty, price))


def exact_money(x: Column) -> Column:
    """A double as an exact decimal for summing; NaN and null become null."""
    return x.try_cast(MONEY_SUM_TYPE)


def exact_amount(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """Unrounded line amount as an exact decimal: ``qty * unit_price``."""
    return _col(qty).cast("decimal(20,0)") * _col(price).try_cast(MONEY_SUM_TYPE)


def money_sum(x: Column) -> Column:
    """Exact sum of decimal amounts (nulls skipped, null when all are null)."""
    return F.sum(x).cast(MONEY_SUM_TYPE)


def to_double(x: Column) -> Column:
    return x.cast("double")


def ratio_half_up_2(numerator: str | Column, denominator: str | Column) -> Column:
    """``round(n / d, 2)`` half away from zero for non-negative counts, exactly.

    ``(200 n + d) div (2 d)`` is ``floor(100 n / d + 1/2)`` computed on
    integers, so no floating-point error can move a value across a half.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a = F.lit(200) * n + d
    b = F.lit(2) * d
    # a - (a mod b) is a multiple of b, so the division below is exact.
    cents = (a - F.pmod(a, b)) / b
    return F.when(d > 0, cents / F.lit(100.0))


def nan_to_null(x: Column) -> Column:
    """Turn a double NaN into null."""
    return F.nanvl(x, F.lit(None).cast("double"))


def zero_if_missing(x: Column) -> Column:
    """Lenient number: null, NaN or non-numeric becomes 0.0."""
    return F.coalesce(nan_to_null(x.try_cast("double")), F.lit(0.0))
