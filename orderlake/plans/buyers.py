"""Buyers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import is_completed
from orderlake.functions.money import exact_amount, money_sum
from orderlake.session import stored

#: The best score; each score covers an equal share of the buyers.
BEST = 5


def lower_values(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with the number of ``rows`` whose value is strictly lower, as ``lower``.

    Values are counted first and sorted in ranges over all tasks; each range adds
    the rows of the ranges before it, so no task sees all values.
    """
    counts = stored(
        rows.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(column).withColumn("range", F.spark_partition_id()), "value-counts"
    )
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n")).select("range", before(Window.orderBy("range")).alias("earlier"))
    within = counts.withColumn("within", before(Window.partitionBy("range").orderBy(column)))
    return within.join(ranges, "range").select(column, (F.col("earlier") + F.col("within")).alias("lower"))


def buyer_scores(order_lines: DataFrame) -> DataFrame:
    """Each buyer's last completed order day, orders and revenue, with a score of 1 (worst) to 5 (best) for each.

    A score tells which fifth of all buyers has lower values; equal values get equal scores.
    """
    lines = order_lines.where(is_completed("order_status") & F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
    per_order = lines.groupBy("user_id", "order_id").agg(F.max("order_date").alias("latest"), money_sum(exact_amount()).alias("amount"))
    buyers = stored(
        per_order.groupBy("user_id").agg(
            F.to_date(F.max("latest")).alias("last_order_day"), F.count("order_id").alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        ),
        "buyers",
    )
    total = buyers.count()
    scored = buyers
    for column, score in (("last_order_day", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        found = lower_values(buyers, column).select(column, F.expr(f"1 + ({BEST} * lower) div {max(total, 1)}").alias(score))
        scored = scored.join(found, column)
    return scored.select("user_id", "last_order_day", "orders", F.col("revenue").cast("double").alias("revenue"), "recency_score", "frequency_score", "revenue_score")


BUYER_SCORES_SQL = """
WITH b AS (SELECT user_id, CAST(max(order_date) AS DATE) AS last_order_day, count(DISTINCT order_id) AS orders,
    coalesce(sum(CAST(qty * unit_price AS DECIMAL(38,6))), 0) AS revenue
  FROM order_lines WHERE lower(order_status) = 'completed' AND order_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1)
SELECT user_id, last_order_day, orders, CAST(revenue AS DOUBLE) AS revenue,
  1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY b.revenue) - 1) // count(*) OVER () AS revenue_score
FROM b
"""
