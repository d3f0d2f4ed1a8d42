"""Joins of order lines to dimensions such as the catalogue and the stock snapshot.

The plans are Spark's to choose: a side that is small by its measured size is
broadcast, and adaptive execution splits the partitions of a product that holds
a large share of the lines.  Join keys can match null to null
(``null_safe=True``), as a dataframe merge does, or follow SQL equality where
null never matches.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame

from orderlake.operators.dedupe import keep_first

_DIM = "__dim_"


def dimension_join(
    fact: DataFrame, dim: DataFrame, key: str | list[str], how: str = "left", null_safe: bool = True
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (one column or several), ``left`` or ``inner``.

    Key columns of the result come from ``fact``; all other ``dim`` columns are
    appended.  Dimension keys may repeat: each fact row then pairs with every
    matching dimension row.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type: {how}")
    keys = [key] if isinstance(key, str) else list(key)
    renamed = dim.withColumnsRenamed({k: _DIM + k for k in keys})
    pairs = [(fact[k], renamed[_DIM + k]) for k in keys]
    match = reduce(and_, (a.eqNullSafe(b) if null_safe else a == b for a, b in pairs))
    return fact.join(renamed, match, how).drop(*(_DIM + k for k in keys))


def lookup_first(
    fact: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    order_by: str,
    columns: list[str],
    null_safe: bool = True,
) -> DataFrame:
    """Left-join ``columns`` of the first ``dim`` row per key (lowest ``order_by``).

    A many-to-one lookup: every fact row is kept exactly once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = keep_first(dim.select(*keys, order_by, *columns), keys, order_by).select(*keys, *columns)
    return dimension_join(fact, first, keys, "left", null_safe)
