"""Stock alerts while orders stream in.

Each product starts from its counted stock, and every completed line takes its
quantity at its order time.  An alert says when the stock first met the bound of a tier.
Lines may come late: they count at their order time, and alerts are corrected.

The stream keeps three tables under its folder:

* ``changes``: units taken per product and order time, in a folder per month and batch;
* ``days``: units taken per product and day, and the most taken at any time of the day, in a folder per month;
* ``alerts``: what each batch added, corrected or withdrew.

A batch reads the changes of its own months alone, and those of the months in which a
bound was met.  All tables are replaced by month or batch, so a batch that is
repeated after a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import is_completed, month_key
from orderlake.functions.stock import TIERS
from orderlake.operators.dedupe import keep_first
from orderlake.session import stored
from orderlake.sinks import files as S

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("taken", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("month", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
DAYS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("taken", T.LongType()),
        T.StructField("most", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("month", T.StringType()),
    ]
)
ALERT_COLUMNS = ["product_id", "stock_status", "reached_at", "stock_left"]
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("stock_status", T.StringType()),
        T.StructField("reached_at", T.TimestampNTZType()),
        T.StructField("stock_left", T.LongType()),
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField("batch", T.LongType()),
    ]
)
#: The batch number of alerts that hold before the first order line.
OUTSET = -1


def counted_stock(inventory: DataFrame) -> DataFrame:
    """Each product's stock over all warehouses, from the first row of each; products without a count are left out."""
    held = keep_first(inventory.where("product_id is not null"), ["product_id", "warehouse_id"], "source_line")
    return held.groupBy("product_id").agg(F.sum("stock_on_hand").alias("stock")).where("stock is not null")


def stock_changes(lines: DataFrame) -> DataFrame:
    """Units that completed lines take per product and order time."""
    sold = lines.where(is_completed("order_status")).dropna(subset=["product_id", "order_date", "qty"])
    moments = sold.groupBy("product_id", "order_date").agg(F.sum("qty").alias("taken"))
    return moments.withColumn("day", F.to_date("order_date")).withColumn("month", month_key("order_date"))


def _running(changes: DataFrame) -> DataFrame:
    """Changes with the units ``so_far`` taken since the start of their day.

    A product's history is split by day, so no task holds all lines of a best seller.
    """
    moments = changes.groupBy("product_id", "day", "order_date").agg(F.sum("taken").alias("taken"))
    return moments.withColumn("so_far", F.sum("taken").over(Window.partitionBy("product_id", "day").orderBy("order_date")))


def day_figures(changes: DataFrame) -> DataFrame:
    """Units taken per product and day, and the most that were taken at any time of it."""
    return _running(changes).groupBy("product_id", "day").agg(F.sum("taken").alias("taken"), F.max("so_far").alias("most")).withColumn("month", month_key("day"))


def stock_alerts(stock: DataFrame, days: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product and tier whose bound the stock ever met: the first time, and the stock then.

    The time is null where the stock met the bound from the outset.  The figures per
    day tell on which day a bound was met; only that day's changes are searched.
    """
    tiers = F.explode(F.array(*[F.struct(F.lit(b).cast("long").alias("bound"), F.lit(n).alias("stock_status")) for b, n in TIERS]))
    bounds = stock.select("product_id", "stock", tiers.alias("tier")).select("product_id", "stock", "tier.*")
    outset = bounds.where("stock <= bound").select(
        "product_id", "stock_status", F.lit(None).cast("timestamp_ntz").alias("reached_at"), F.col("stock").alias("stock_left")
    )
    earlier = F.sum("taken").over(Window.partitionBy("product_id").orderBy("day")) - F.col("taken")
    met = stored(
        days.withColumn("earlier", earlier).join(bounds.where("stock > bound"), "product_id")
        .where("stock - earlier - most <= bound")
        .groupBy("product_id", "stock_status", "bound").agg(F.min_by(F.struct("day", F.expr("stock - earlier").alias("morning")), "day").alias("first"))
        .select("product_id", "stock_status", "bound", "first.*"),
        "days-of-alerts",
    )
    left = F.col("morning") - F.col("so_far")
    months = [r.month for r in met.select(month_key("day").alias("month")).distinct().collect()]
    reached = (
        _running(changes.where(F.col("month").isin(months)).join(met.select("product_id", "day").distinct(), ["product_id", "day"], "left_semi"))
        .join(met, ["product_id", "day"]).where(left <= F.col("bound"))
        .groupBy("product_id", "stock_status").agg(F.min(F.struct("order_date", left.alias("stock_left"))).alias("first"))
        .select("product_id", "stock_status", F.col("first.order_date").alias("reached_at"), "first.stock_left")
    )
    return outset.union(reached)


def read_alerts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The alerts as they stand now, or as they stood ``before`` a batch."""
    log = S.read_store(spark, f"{root.rstrip('/')}/alerts", ALERTS_SCHEMA)
    if before is not None:
        log = log.where(F.col("batch") < before)
    latest = log.groupBy("product_id", "stock_status").agg(F.max_by(F.struct("reached_at", "stock_left", "withdrawn"), "batch").alias("latest"))
    return latest.select("product_id", "stock_status", "latest.*").where("not withdrawn").select(*ALERT_COLUMNS)


def start_stock_alerts(
    spark: SparkSession, lines: DataFrame, inventory: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; read its alerts with :func:`read_alerts`.

    Each batch adds to ``root/alerts`` what is new, corrected or withdrawn, so a
    reader of that folder is told of every change once.
    """
    base = root.rstrip("/")
    stock = stored(counted_stock(inventory), "counted-stock")

    def publish_alerts(number: int) -> None:
        days, changes = S.read_store(spark, f"{base}/days", DAYS_SCHEMA), S.read_store(spark, f"{base}/changes", CHANGES_SCHEMA)
        known = read_alerts(spark, root, before=number).select("product_id", "stock_status", F.struct("reached_at", "stock_left").alias("known"))
        now = stock_alerts(stock, days, changes).select("product_id", "stock_status", F.struct("reached_at", "stock_left").alias("now"))
        news = now.join(known, ["product_id", "stock_status"], "full").where(~F.col("now").eqNullSafe(F.col("known")))
        entry = news.select("product_id", "stock_status", "now.*", F.col("now").isNull().alias("withdrawn"), F.lit(number).cast("long").alias("batch"))
        S.replace_partitions(stored(entry, "alert-changes"), f"{base}/alerts", ["batch"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        S.replace_partitions(stock_changes(batch).withColumn("batch", F.lit(batch_id).cast("long")), f"{base}/changes", ["month", "batch"])
        changes = S.read_store(spark, f"{base}/changes", CHANGES_SCHEMA)
        touched = [r.month for r in changes.where(F.col("batch") == batch_id).select("month").distinct().collect()]
        if not touched:
            return
        S.replace_partitions(day_figures(changes.where(F.col("month").isin(touched))), f"{base}/days", ["month"])
        publish_alerts(batch_id)

    if not S.path_exists(spark, f"{base}/alerts"):
        publish_alerts(OUTSET)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


LIVE_STOCK_ALERTS_SQL = """
WITH h AS (SELECT product_id, sum(stock_on_hand) AS stock FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY source_line) AS place FROM inventory
    WHERE product_id IS NOT NULL) WHERE place = 1 GROUP BY 1 HAVING sum(stock_on_hand) IS NOT NULL),
m AS (SELECT product_id, order_date, sum(qty) AS taken FROM order_lines
  WHERE lower(order_status) = 'completed' AND order_date IS NOT NULL AND qty IS NOT NULL GROUP BY 1, 2),
s AS (SELECT product_id, order_date, stock - sum(taken) OVER (PARTITION BY product_id ORDER BY order_date) AS stock_left
  FROM m JOIN h USING (product_id) UNION ALL SELECT product_id, NULL, stock FROM h),
t AS (SELECT * FROM (VALUES (10, 'Critical'), (50, 'Low'), (100, 'Warning')) AS v(bound, stock_status))
SELECT product_id, stock_status, order_date AS reached_at, CAST(stock_left AS BIGINT) AS stock_left FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, stock_status ORDER BY order_date NULLS FIRST) AS place
  FROM s JOIN t ON stock_left <= bound) WHERE place = 1
"""
