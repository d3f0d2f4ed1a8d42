"""The order-status rule.

An order line is *completed* when its status, lower-cased, equals
``completed`` exactly.  There is no trimming: ``COMPLETED`` counts,
``completed `` (trailing space) and null do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
CANCELLED = "cancelled"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "order_status") -> Column:
    """Boolean that is null for a null status; use it in ``where``."""
    return F.lower(_col(status)) == F.lit(COMPLETED)


def completed_flag(status: str | Column = "order_status") -> Column:
    """Like :func:`is_completed` but false, never null, for a null status."""
    return F.coalesce(is_completed(status), F.lit(False))


def is_cancelled(status: str | Column = "order_status") -> Column:
    """True when the lower-cased status is ``cancelled``; false for null."""
    return F.coalesce(F.lower(_col(status)) == F.lit(CANCELLED), F.lit(False))
