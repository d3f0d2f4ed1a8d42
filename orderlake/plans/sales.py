"""Sales figures for planning: daily sales, late revenue, current lines, stock cover and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import file_date, is_completed
from orderlake.functions.money import exact_amount, money_sum
from orderlake.operators.dedupe import keep_first
from orderlake.session import stored

LINE_KEY = ["order_id", "order_date", "user_id", "product_id", "qty", "unit_price"]


def late_revenue_share(order_lines: DataFrame) -> DataFrame:
    """Per order day: the part of completed revenue that arrived in a later day's file.

    Amounts are summed per day and file first, so each file's date is read once
    per day rather than once per line.
    """
    lines = order_lines.where(is_completed("order_status")).select(
        F.to_date("order_date").alias("order_day"), "source_file", exact_amount().alias("amount")
    )
    per_file = (
        lines.dropna(subset=["order_day", "amount"]).groupBy("order_day", "source_file").agg(money_sum(F.col("amount")).alias("amount"))
        .withColumn("delay", F.greatest(F.coalesce(F.date_diff(file_date("source_file"), "order_day"), F.lit(0)), F.lit(0)))
    )
    days = per_file.groupBy("order_day").agg(
        F.sum("amount").cast("double").alias("revenue"),
        F.sum(F.when(F.col("delay") > 0, F.col("amount")).otherwise(0)).cast("double").alias("late_revenue"),
        F.max("delay").cast("long").alias("last_delay_days"),
    )
    share = F.try_divide("late_revenue", "revenue")
    return days.select("order_day", "revenue", "late_revenue", share.alias("late_share"), "last_delay_days")


LATE_REVENUE_SHARE_SQL = """
WITH l AS (
  SELECT CAST(order_date AS DATE) AS order_day, CAST(qty * unit_price AS DECIMAL(38,6)) AS amount,
    greatest(coalesce(CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE) - CAST(order_date AS DATE), 0), 0) AS delay
  FROM order_lines WHERE lower(order_status) = 'completed' AND order_date IS NOT NULL AND qty * unit_price IS NOT NULL),
d AS (SELECT order_day, CAST(sum(amount) AS DOUBLE) AS revenue,
    CAST(sum(CASE WHEN delay > 0 THEN amount ELSE 0 END) AS DOUBLE) AS late_revenue, CAST(max(delay) AS BIGINT) AS last_delay_days
  FROM l GROUP BY 1)
SELECT order_day, revenue, late_revenue, late_revenue / nullif(revenue, 0) AS late_share, last_delay_days FROM d
"""


def daily_sales(order_lines: DataFrame) -> DataFrame:
    """Per day: completed revenue, orders, average order value, buyers and first-time buyers."""
    lines = order_lines.where(is_completed("order_status") & F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("order_day"), "order_id", "user_id", exact_amount().alias("amount")
    )
    # One row per order, buyer and day gives all figures: its lines are read once.
    orders = stored(lines.groupBy("order_day", "order_id", "user_id").agg(money_sum(F.col("amount")).alias("amount")), "order-days")
    days = orders.groupBy("order_day").agg(
        F.sum("amount").cast("double").alias("revenue"), F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers")
    )
    first_days = orders.where("user_id is not null").groupBy("user_id").agg(F.min("order_day").alias("order_day"))
    new = first_days.groupBy("order_day").agg(F.count("*").alias("new_buyers"))
    return days.join(new, "order_day", "left").select(
        "order_day", "revenue", "orders", F.try_divide("revenue", "orders").alias("average_order_value"),
        "buyers", F.coalesce("new_buyers", F.lit(0)).alias("new_buyers"),
    ).orderBy("order_day")


DAILY_SALES_SQL = """
WITH l AS (SELECT *, CAST(order_date AS DATE) AS order_day FROM order_lines
  WHERE lower(order_status) = 'completed' AND order_date IS NOT NULL),
f AS (SELECT user_id, min(order_day) AS first_day FROM l WHERE user_id IS NOT NULL GROUP BY 1)
SELECT order_day, CAST(sum(CAST(qty * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders,
  CAST(sum(CAST(qty * unit_price AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS average_order_value,
  count(DISTINCT l.user_id) AS buyers, count(DISTINCT CASE WHEN first_day = order_day THEN l.user_id END) AS new_buyers
FROM l LEFT JOIN f ON l.user_id = f.user_id GROUP BY order_day
"""


def line_versions(order_lines: DataFrame) -> DataFrame:
    """Each order line once per file that holds it, in its state there, with the number of repeats.

    The state is the status that comes first in the alphabet, ignoring case, and a
    missing status last.
    """
    status = F.col("order_status")
    per_file = order_lines.groupBy(*LINE_KEY, "source_file").agg(
        F.min(F.struct(status.isNull(), F.lower(status), status.alias("order_status"))).alias("state"),
        F.count("*").alias("versions"),
    )
    return per_file.select(*LINE_KEY, "state.order_status", "source_file", "versions")


def newest_versions(versions: DataFrame, *keep: str) -> DataFrame:
    """The newest of each line's :func:`line_versions` and their number; the columns ``keep`` follow from the line."""
    newest = F.max(F.struct("source_file", "order_status")).alias("newest")
    merged = versions.groupBy(*LINE_KEY, *keep).agg(newest, F.sum("versions").alias("versions"))
    return merged.select(*LINE_KEY, "newest.order_status", "newest.source_file", "versions", *keep)


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """The newest version of each order line and how many versions were sent.

    Versions are combined before the shuffle, so a line sent very often costs no
    more.  :mod:`orderlake.plans.line_store` keeps the same rows up to date file by file.
    """
    return newest_versions(line_versions(order_lines))


CURRENT_ORDER_LINES_SQL = """
SELECT order_id, order_date, user_id, product_id, qty, unit_price, order_status, source_file, versions FROM (
  SELECT *, count(*) OVER w AS versions, row_number() OVER (w ORDER BY source_file DESC, lower(order_status) NULLS LAST, order_status) AS place
  FROM order_lines WINDOW w AS (PARTITION BY order_id, order_date, user_id, product_id, qty, unit_price)) WHERE place = 1
"""


def stock_cover(order_lines: DataFrame, inventory: DataFrame, products: DataFrame, days: int = 28) -> DataFrame:
    """Days that each product's stock lasts at its rate of sale over the last ``days`` days."""
    last = order_lines.agg(F.to_date(F.max("order_date")).alias("last")).first()["last"]
    recent = F.lit(None).cast("boolean") if last is None else F.col("order_date") >= F.date_sub(F.lit(last), days - 1).cast("timestamp_ntz")
    sold = (
        order_lines.where(is_completed("order_status") & recent & F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("units_sold"))
    )
    held = (
        keep_first(inventory.where("product_id is not null"), ["product_id", "warehouse_id"], "source_line")
        .groupBy("product_id").agg(F.sum("stock_on_hand").alias("stock_on_hand"))
    )
    named = keep_first(products, ["product_id"], "source_line").select("product_id", "product_name", "category")
    joined = held.join(sold, "product_id", "full").join(named, "product_id", "left")
    joined = joined.withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    cover = F.when(F.col("units_sold") > 0, F.col("stock_on_hand") * days / F.col("units_sold"))
    return joined.select(
        "product_id", "product_name", "category", "stock_on_hand", "units_sold", cover.alias("days_of_cover")
    ).orderBy(F.col("days_of_cover").asc_nulls_last())


STOCK_COVER_SQL = """
WITH s AS (SELECT product_id, coalesce(sum(qty), 0) AS units_sold FROM order_lines
  WHERE lower(order_status) = 'completed' AND product_id IS NOT NULL
    AND CAST(order_date AS DATE) > (SELECT CAST(max(order_date) AS DATE) - 28 FROM order_lines) GROUP BY 1),
h AS (SELECT product_id, sum(stock_on_hand) AS stock_on_hand FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY source_line) AS place FROM inventory
  WHERE product_id IS NOT NULL) WHERE place = 1 GROUP BY 1),
n AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_line) AS place FROM products)
SELECT product_id, product_name, category, CAST(stock_on_hand AS BIGINT) AS stock_on_hand,
  CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold,
  CASE WHEN units_sold > 0 THEN CAST(stock_on_hand AS DOUBLE) * 28 / CAST(units_sold AS DOUBLE) END AS days_of_cover
FROM h FULL JOIN s USING (product_id) LEFT JOIN (SELECT product_id, product_name, category FROM n WHERE place = 1) USING (product_id)
"""


def bought_together(order_lines: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` other products that most completed orders hold with it.

    An order holds a product once, however often it is listed.  Each pair within
    an order is counted once and then given to both products, and only the first
    ``k`` partners of a product are passed on to the ranking.
    """
    held = (
        order_lines.where(is_completed("order_status")).select("order_id", "product_id").dropna().distinct()
    )
    partner = held.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (
        held.join(partner, "order_id").where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders"))
    )
    a, b = F.col("product_id"), F.col("other_product_id")
    both_ways = F.array(
        F.struct(a.alias("product_id"), b.alias("other_product_id"), "orders"),
        F.struct(b.alias("product_id"), a.alias("other_product_id"), "orders"),
    )
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_product_id"))
    best = pairs.select(F.inline(both_ways)).withColumn("rank", place).where(F.col("rank") <= k)
    sizes = held.groupBy("product_id").agg(F.count("*").alias("held_by"))
    return best.join(sizes, "product_id").select(
        "product_id", F.col("rank").cast("long").alias("rank"), "other_product_id", "orders",
        (F.col("orders") / F.col("held_by")).alias("share"),
    )


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE lower(order_status) = 'completed' AND order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_product_id) AS rank FROM p)
SELECT product_id, rank, other_product_id, orders, orders / (SELECT count(*) FROM h WHERE h.product_id = r.product_id) AS share
FROM r WHERE rank <= 5
"""
