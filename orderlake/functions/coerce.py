"""Strict and lenient conversion of CSV text to typed values.

Every strict converter returns a pair of columns ``(value, ok)``.  ``value`` is
the converted value or null; ``ok`` is false exactly when a non-null text
could not be converted.  Null text stays null and is always ok.

Rules:

* integer: a number with no fractional part, written as an integer, a decimal
  or in exponent notation (``2``, ``2.0``, ``+3``, ``1e3``), white space
  around it allowed, inside the 64-bit range.  ``2.5`` and text fail.
* double: decimal or exponent notation.  Other text fails.
* timestamp: ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` with an
  optional fraction of up to 6 digits, read zone-less.
* text: unchanged; a missing value becomes the three-letter text ``nan``,
  the way the batch job's contract turns missing text into a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in the raw exports.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

# Text written for a missing value by the contract's text conversion.
MISSING_TEXT = "nan"

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE = r"^\s*([+-]?\d{1,38})(?:\.0*)?\s*$"
_EXPONENT = r"^\s*[+-]?(\.\d+|(\d+\.?\d*|\.\d+)[eE][+-]?\d+)\s*$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(raw: str | Column) -> Column:
    """Map the missing-value tokens (and the empty string) to null."""
    c = _col(raw)
    return F.when(~c.isin(NULL_TOKENS), c)


def strict_int(raw: str | Column) -> tuple[Column, Column]:
    c = _col(raw)
    # Plain numbers are judged by their text, so that no digit of a fraction is lost.
    plain = F.regexp_extract(c, _WHOLE, 1).try_cast("decimal(38,0)")
    number = F.when(c.rlike(_EXPONENT), F.trim(c))
    exact, near = number.try_cast("decimal(38,18)"), number.try_cast("double")
    scaled = F.when((exact == F.floor(exact)) & (near == F.floor(near)), exact.cast("decimal(38,0)"))
    whole = F.coalesce(plain, scaled)
    value = F.when(whole.between(F.lit(_LONG_MIN), F.lit(_LONG_MAX)), whole.cast("long"))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def strict_float(raw: str | Column) -> tuple[Column, Column]:
    c = _col(raw)
    value = F.when(c.rlike(_NUMBER), F.trim(c).try_cast("double"))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def strict_timestamp(raw: str | Column) -> tuple[Column, Column]:
    c = _col(raw)
    value = F.when(c.rlike(_TIMESTAMP), c.try_cast("timestamp_ntz"))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def contract_text(raw: str | Column) -> tuple[Column, Column]:
    c = _col(raw)
    return F.coalesce(c, F.lit(MISSING_TEXT)), F.lit(True)


STRICT = {
    "int": strict_int,
    "float": strict_float,
    "timestamp": strict_timestamp,
    "text": contract_text,
}


def strict(kind: str, raw: str | Column) -> tuple[Column, Column]:
    """Dispatch on a contract kind (``int``, ``float``, ``timestamp``, ``text``)."""
    return STRICT[kind](raw)


def lenient(kind: str, raw: str | Column) -> Column:
    """Best-effort conversion: a value that fails strict conversion becomes null.

    Text stays as it is (null stays null), unlike the contract's text rule.
    """
    if kind == "text":
        return _col(raw)
    return strict(kind, raw)[0]
