"""Units that each product is expected to sell, from its share of the past year's sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.functions import is_completed
from orderlake.session import stored

#: 52 whole weeks, so that days of a year ago fall on the same weekdays.
YEAR_DAYS = 364


def _units(start: dt.date, days: int) -> Column:
    """Units sold in the ``days`` days from ``start``."""
    inside = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + dt.timedelta(days)))
    return F.coalesce(F.sum(F.when(inside, F.col("qty"))), F.lit(0))


def _known_before(start: dt.date, days: int, name: str) -> list[Column]:
    """Each product's figures that a forecast for the ``days`` days from ``start`` is made of; all are older."""
    year_ago = start - dt.timedelta(YEAR_DAYS)
    return [
        _units(year_ago, YEAR_DAYS).alias(f"{name}_year"),
        _units(start - dt.timedelta(days), days).alias(f"{name}_recent"),
        _units(year_ago - dt.timedelta(days), days).alias(f"{name}_before_year_ago"),
        _units(year_ago, days).alias(f"{name}_from_year_ago"),
    ]


def _expected(name: str, totals: Row, start: dt.date, days: int) -> Column:
    """A product's share of the past year's units, times the units that all products will sell.

    The total is that of the latest ``days`` days.  Where the history is long enough, it
    follows last year's change at this season, damped by its square root: one
    year's change is partly chance.
    """
    year, total = totals[f"{name}_year"], max(totals[f"{name}_recent"], 0)
    before, after = totals[f"{name}_before_year_ago"], totals[f"{name}_from_year_ago"]
    whole = days <= YEAR_DAYS and totals["first_day"] <= start - dt.timedelta(YEAR_DAYS + days)
    season = (after / before) ** 0.5 if whole and before > 0 and after > 0 else 1.0
    rate = total * season / year if year > 0 else 0.0
    return F.greatest(F.col(f"{name}_year"), F.lit(0)) * F.lit(float(rate))


def demand_forecast(order_lines: DataFrame, days: int = 28) -> DataFrame:
    """Per product: units sold in the latest ``days`` days, what was expected for them, and for as many days to come.

    ``test_forecast`` uses only lines from before those days, so comparing it with
    ``units_sold`` shows how far ``forecast`` can be trusted.  A product without a
    sale in the year before is expected to sell nothing.  The lines are reduced to one row
    per product before anything else.
    """
    last = order_lines.agg(F.to_date(F.max("order_date")).alias("last")).first()["last"] or dt.date(1970, 1, 1)
    ahead = last + dt.timedelta(1)
    tested = ahead - dt.timedelta(days)
    sales = order_lines.where(is_completed("order_status")).select("product_id", F.to_date("order_date").alias("day"), "qty").dropna()
    figures = [*_known_before(tested, days, "test"), *_known_before(ahead, days, "next")]
    products = stored(sales.groupBy("product_id").agg(F.min("day").alias("first_day"), *figures), "product-demand")
    sums = [F.sum(c).alias(c) for c in products.columns if c not in ("product_id", "first_day")]
    totals = products.agg(F.min("first_day").alias("first_day"), *sums).first()
    if totals["first_day"] is None:
        expected = [F.lit(0.0), F.lit(0.0)]
    else:
        expected = [_expected("test", totals, tested, days), _expected("next", totals, ahead, days)]
    return products.select(
        "product_id", F.col("next_recent").alias("units_sold"), expected[0].alias("test_forecast"), expected[1].alias("forecast")
    )


DEMAND_FORECAST_SQL = """
WITH s AS (SELECT product_id, qty, CAST(order_date AS DATE) AS day FROM order_lines
  WHERE lower(order_status) = 'completed' AND product_id IS NOT NULL AND order_date IS NOT NULL AND qty IS NOT NULL),
w AS (SELECT CAST(max(order_date) AS DATE) + 1 AS ahead FROM order_lines),
c AS (SELECT 'next' AS name, ahead AS start FROM w UNION ALL SELECT 'test', ahead - 28 FROM w),
t AS (SELECT name, start,
    coalesce(sum(qty) FILTER (day >= start - 364 AND day < start), 0) AS year,
    greatest(coalesce(sum(qty) FILTER (day >= start - 28 AND day < start), 0), 0) AS recent,
    sum(qty) FILTER (day >= start - 392 AND day < start - 364) AS before,
    sum(qty) FILTER (day >= start - 364 AND day < start - 336) AS after, min(day) AS first_day
  FROM c, s GROUP BY name, start),
r AS (SELECT name, start, CASE WHEN year > 0 THEN recent / year ELSE 0 END
    * CASE WHEN first_day <= start - 392 AND before > 0 AND after > 0 THEN sqrt(after / before) ELSE 1 END AS rate FROM t),
p AS (SELECT product_id, name, any_value(rate) * greatest(coalesce(sum(qty) FILTER (day >= start - 364 AND day < start), 0), 0) AS expected,
    coalesce(sum(qty) FILTER (day >= start - 28 AND day < start), 0) AS latest
  FROM s, r GROUP BY product_id, name)
SELECT product_id, CAST(max(latest) FILTER (name = 'next') AS BIGINT) AS units_sold,
  CAST(max(expected) FILTER (name = 'test') AS DOUBLE) AS test_forecast, CAST(max(expected) FILTER (name = 'next') AS DOUBLE) AS forecast
FROM p GROUP BY product_id
"""
