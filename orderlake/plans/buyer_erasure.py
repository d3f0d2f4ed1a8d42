"""Stored order lines from which the identity of long inactive buyers can be removed.

Lines are stored by the month in which they were ordered, and each month has two
slots, of which one is in use.  An erasure writes the months that it changes to
their other slots, commits the switch in one small file, and then empties the slots
that are no longer in use.  If it breaks off before the commit, the table is as it
was; after it, the table is finished, and the next run empties what is left over.
One run may change the table at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.line_store import in_slots, slots_in_use
from orderlake.sinks import files as S
from orderlake.streaming.revenue import ORDER_LINES_SCHEMA

STORE_SCHEMA = T.StructType([*ORDER_LINES_SCHEMA.fields, T.StructField("month", T.StringType()), T.StructField("slot", T.IntegerType())])
COMMIT_SCHEMA = T.StructType([T.StructField("month", T.StringType()), T.StructField("slot", T.IntegerType()), T.StructField("number", T.LongType())])


def _write(lines: DataFrame, root: str, emptied: DataFrame | None = None) -> None:
    S.replace_partitions(lines.select(*STORE_SCHEMA.fieldNames()), f"{root.rstrip('/')}/lines", ["slot", "month"], emptied)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return S.read_store(spark, f"{root.rstrip('/')}/commits", COMMIT_SCHEMA)


def _commit(spark: SparkSession, root: str, slots: dict[str, int]) -> None:
    """Make ``slots`` the ones in use for their months, all at once."""
    number = _commits(spark, root).agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    entry = spark.createDataFrame([(m, s, number) for m, s in slots.items()], COMMIT_SCHEMA)
    S.replace_partitions(entry.coalesce(1), f"{root.rstrip('/')}/commits", ["number"])


def store_order_lines(order_lines: DataFrame, root: str) -> None:
    """Store order lines in the new folder ``root``; lines without a date share one month of their own."""
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))
    _write(order_lines.withColumn("month", month).withColumn("slot", F.lit(0)), root)
    months = S.read_store(order_lines.sparkSession, f"{root.rstrip('/')}/lines", STORE_SCHEMA).select("month").distinct().collect()
    _commit(order_lines.sparkSession, root, {r.month: 0 for r in months})


def _lines_in_use(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, int]]:
    slots = slots_in_use(_commits(spark, root))
    return in_slots(S.read_store(spark, f"{root.rstrip('/')}/lines", STORE_SCHEMA), slots), slots


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored order lines as they are now."""
    return _lines_in_use(spark, root)[0].select(*ORDER_LINES_SCHEMA.fieldNames())


def inactive_buyers(lines: DataFrame, last: dt.date | None, days: int) -> DataFrame:
    """Buyers whose latest order is more than ``days`` days before ``last``, with the months of their lines.

    A buyer without any dated line is not among them.
    """
    ordered = lines.where("user_id is not null").groupBy("user_id").agg(
        F.to_date(F.max("order_date")).alias("latest"), F.collect_set("month").alias("months")
    )
    return ordered.where(F.date_diff(F.lit(last).cast("date"), "latest") > days).select("user_id", "months")


def forget_inactive_buyers(spark: SparkSession, root: str, days: int = 365) -> int:
    """Set ``user_id`` to null in all lines of buyers inactive for more than ``days`` days; returns how many were erased.

    Every other value stays, so reports that don't use buyers don't change.  Only
    months with such lines are rewritten.  Afterwards no stored file holds an erased
    number; for that reason the list of these buyers is never written to a table either.
    """
    lines, slots = _lines_in_use(spark, root)
    last = lines.agg(F.to_date(F.max("order_date")).alias("last")).first()["last"]
    inactive = inactive_buyers(lines, last, days)
    # As many months as the history has.
    found = inactive.select("user_id", F.explode("months").alias("month")).groupBy("month").count().collect()
    months = [r.month for r in found]
    erased = inactive.count() if months else 0
    if months:
        gone = inactive.select("user_id", F.lit(True).alias("gone"))
        slot = F.lit(1) - F.col("slot")
        rewritten = (
            lines.where(F.col("month").isin(months)).join(gone, "user_id", "left")
            .withColumn("user_id", F.when(F.col("gone").isNull(), F.col("user_id"))).withColumn("slot", slot)
        )
        _write(rewritten, root)
        slots |= {m: 1 - slots[m] for m in months}
        _commit(spark, root, {m: slots[m] for m in months})
    _empty_unused(spark, root, slots)
    return erased


def _empty_unused(spark: SparkSession, root: str, slots: dict[str, int]) -> None:
    """Replace the files of all slots that are not in use by placeholders."""
    stored = S.read_store(spark, f"{root.rstrip('/')}/lines", STORE_SCHEMA).select("month", "slot").distinct().collect()
    unused = [(r.month, r.slot) for r in stored if slots.get(r.month) != r.slot]
    if unused:
        _write(spark.createDataFrame([], STORE_SCHEMA), root, spark.createDataFrame(unused, "month string, slot int"))


REMEMBERED_LINES_SQL = """
WITH i AS (SELECT user_id FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1
  HAVING CAST(max(order_date) AS DATE) < (SELECT CAST(max(order_date) AS DATE) - 365 FROM order_lines))
SELECT order_id, order_date, CASE WHEN i.user_id IS NULL THEN l.user_id END AS user_id, product_id, qty, unit_price,
  order_status, order_total, source_file
FROM order_lines l LEFT JOIN i ON l.user_id = i.user_id
"""
